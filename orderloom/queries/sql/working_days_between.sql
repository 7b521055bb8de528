SELECT order_id, erstellt_am::DATE AS from_date, capture_date::DATE AS to_date,
    (SELECT count(*) FROM {{dim_working_days}} w
     WHERE w.datum > o.erstellt_am::DATE AND w.datum <= o.capture_date::DATE)::INT AS working_days
FROM order_doc o
