SELECT if(year(datum) BETWEEN 2020 AND 2026, year(datum)::VARCHAR, 'other') AS partition_name,
    count(*) AS row_count, count(DISTINCT order_line_id) AS line_count,
    min(datum) AS first_datum, max(datum) AS last_datum
FROM appointment
GROUP BY partition_name
