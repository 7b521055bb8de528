SELECT
    CASE WHEN days_until_expiry > 60 THEN 'OK' WHEN days_until_expiry > 30 THEN 'WARNUNG' ELSE 'KRITISCH' END AS band,
    count(*) AS count_orders,
    count(*) FILTER (days_until_expiry BETWEEN 0 AND 30) AS v1_expiring_orders
FROM {{fact_expiry_calculation}}
GROUP BY band
