FROM (
    FROM order_doc
    UNION ALL BY NAME
    SELECT * EXCLUDE (export_date, reject_reason) FROM {{converted_export}} WHERE reject_reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY geaendert_am DESC NULLS LAST, change_id DESC NULLS LAST) = 1
