WITH calendar AS (FROM {{dim_working_days}})
SELECT e.order_id, e.provider_id, expired_at, ohne_insurer_invoice, net_amount,
    (SELECT count(*) FROM calendar WHERE datum > $as_of AND datum <= e.expired_at)::INT AS working_days_left,
    row_number() OVER (PARTITION BY e.provider_id ORDER BY expired_at, e.order_id)::INT AS urgency_rank
FROM {{fact_expiry_calculation}} e JOIN order_doc o ON o.order_id = e.order_id
WHERE expired_at BETWEEN $as_of AND (SELECT datum FROM calendar WHERE working_days_relative_to_today = 20)
