SELECT event_id, order_id, datum::DATE + 180 AS expiry_date,
    count(*) OVER (PARTITION BY order_id) AS appointment_count
FROM appointment JOIN order_line USING (order_line_id)
WHERE order_id IS NOT NULL AND datum::DATE + 180 >= $as_of - 180
