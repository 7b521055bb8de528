SELECT subject, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, category)::INT AS size_rank
FROM (
    SELECT 'expiry_status' AS subject, expiry_status AS category FROM {{fact_expiry_calculation}}
    UNION ALL SELECT 'order_status', order_status FROM {{fact_order}}
    UNION ALL SELECT 'sorting_category', sorting_category FROM {{dim_provider}}
)
GROUP BY subject, category
