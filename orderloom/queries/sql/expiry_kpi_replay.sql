WITH days AS (
    SELECT generate_series::DATE AS day
    FROM generate_series($as_of - INTERVAL 12 MONTH, $as_of::TIMESTAMP, INTERVAL 1 DAY)
),
services AS (
    SELECT order_id, ohne_insurer_invoice, datum
    FROM {{fact_expiry_calculation}} JOIN order_line USING (order_id) JOIN appointment USING (order_line_id)
    WHERE order_id_deleted = 0 AND datum >= '2000-01-01'
),
expiries AS (
    SELECT day, order_id, ohne_insurer_invoice, max(datum)::DATE + 180 AS expires
    FROM days JOIN services ON datum <= day::TIMESTAMP
    GROUP BY day, order_id, ohne_insurer_invoice
)
SELECT day AS abfragedatum,
    count(order_id) AS open_orders,
    count(*) FILTER (expires > day AND expires <= last_day(day)) AS expiringe_vo_gesamt,
    count(*) FILTER (expires > day AND expires <= last_day(day) AND ohne_insurer_invoice = 1)
        AS d4_expiringe_vo_ohne_kr,
    count(*) FILTER (expires < day) AS bereits_expired
FROM days LEFT JOIN expiries USING (day)
GROUP BY day
