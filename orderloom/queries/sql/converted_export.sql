WITH cells AS (
    SELECT change_id, name, nullif(trim(text, ' '), '') AS text
    FROM (
        SELECT change_id,
            unnest(['exported', 'in_progress', 'deleted', 'payout_date', 'capture_date', 'erstellt_am',
                'scan_date', 'geaendert_am', 'net_amount']) AS name,
            unnest([exported, in_progress, deleted, payout_date, capture_date, erstellt_am,
                scan_date, geaendert_am, net_amount]) AS text
        FROM (SELECT DISTINCT * FROM order_export)
    )
),
typed AS (
    SELECT *,
        CASE WHEN name IN ('exported', 'in_progress', 'deleted') THEN 'bad_flag'
            WHEN name = 'net_amount' THEN 'bad_amount' ELSE 'bad_time' END AS failure,
        CASE WHEN failure <> 'bad_flag' THEN NULL
            WHEN regexp_full_match(text, '0|[fF][aA][lL][sS][eE]') THEN 0
            WHEN regexp_full_match(text, '1|[tT][rR][uU][eE]') THEN 1 END AS flag,
        CASE WHEN failure = 'bad_time' AND text NOT LIKE '0000%'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(text AS TIMESTAMP) END AS moment,
        translate(text, '$,', '') AS digits,
        CASE WHEN failure = 'bad_amount' AND regexp_full_match(digits, '-?\d{1,15}(\.\d+)?')
            THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount
    FROM cells
),
changes AS (
    SELECT change_id,
        max(flag) FILTER (name = 'exported') AS exported,
        max(flag) FILTER (name = 'in_progress') AS in_progress,
        max(flag) FILTER (name = 'deleted') AS deleted,
        max(moment) FILTER (name = 'payout_date') AS payout_date,
        max(moment) FILTER (name = 'capture_date') AS capture_date,
        max(moment) FILTER (name = 'erstellt_am') AS erstellt_am,
        max(moment) FILTER (name = 'scan_date') AS scan_date,
        max(moment) FILTER (name = 'geaendert_am') AS geaendert_am,
        max(amount) AS net_amount,
        arg_min(failure, list_position(['bad_flag', 'bad_time', 'bad_amount'], failure))
            FILTER (text IS NOT NULL AND flag IS NULL AND moment IS NULL AND amount IS NULL) AS failure
    FROM typed
    GROUP BY change_id
)
SELECT * EXCLUDE (failure),
    CASE WHEN order_id IS NULL THEN 'missing_key'
        ELSE coalesce(failure, if(geaendert_am IS NULL, 'missing_version', NULL)) END AS reject_reason
FROM (
    SELECT DISTINCT * EXCLUDE (exported, in_progress, deleted, payout_date, capture_date, erstellt_am,
        scan_date, geaendert_am, net_amount)
    FROM order_export
) JOIN changes USING (change_id)
