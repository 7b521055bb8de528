WITH changes AS (
    SELECT * EXCLUDE (export_date, reject_reason)
    FROM {{converted_export}}
    WHERE reject_reason IS NULL
),
versions AS (
    FROM order_doc WHERE order_id IN (SELECT order_id FROM changes)
    UNION ALL BY NAME
    FROM changes
),
compared AS (
    SELECT order_id, row_number() OVER history::INT AS version_no, change_id,
        geaendert_am AS valid_from, lead(geaendert_am) OVER history AS valid_to,
        to_json(versions) AS state, lag(to_json(versions)) OVER history AS previous
    FROM versions
    WINDOW history AS (
        PARTITION BY order_id ORDER BY geaendert_am NULLS FIRST, change_id NULLS FIRST)
)
SELECT * EXCLUDE (state, previous), (valid_to IS NULL)::INT AS is_current,
    CASE WHEN version_no > 1 THEN coalesce(array_to_string([
        name FOR name IN json_keys(state)
        IF name NOT IN ('geaendert_am', 'change_id')
            AND json_extract_string(state, name) IS DISTINCT FROM json_extract_string(previous, name)
    ], ', '), '') END AS changed_columns
FROM compared
