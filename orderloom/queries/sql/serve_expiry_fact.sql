SELECT read_mode, expiry_status, fact_as_of, count(*) AS count_orders,
    sum(ohne_insurer_invoice)::BIGINT AS without_invoice,
    min(days_until_expiry) AS min_days, max(days_until_expiry) AS max_days
FROM (
    SELECT 'stored' AS read_mode, $as_of - 7 AS fact_as_of, * FROM {{fact_expiry_calculation - 7}}
    UNION ALL
    SELECT 'live', $as_of, * FROM {{fact_expiry_calculation}}
)
GROUP BY ALL
