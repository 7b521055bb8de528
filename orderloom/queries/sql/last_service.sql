SELECT order_id, max(datum)::DATE AS last_service_date, count(event_id) AS event_count
FROM appointment JOIN order_line USING (order_line_id)
WHERE order_id IS NOT NULL AND datum BETWEEN '2000-01-01' AND $as_of::TIMESTAMP
GROUP BY order_id
