SELECT export_date,
    (SELECT count(*) FROM order_export e WHERE e.export_date = c.export_date) AS delivered_rows,
    count(*) AS changes,
    count(reject_reason) AS rejected,
    count(DISTINCT order_id) FILTER (reject_reason IS NULL) AS orders_touched,
    (export_date - lag(export_date) OVER (ORDER BY export_date))::INT AS days_since_previous,
    if(export_date - lag(export_date) OVER (ORDER BY export_date) > 2, 1, 0) AS outage
FROM {{converted_export}} c
GROUP BY export_date
