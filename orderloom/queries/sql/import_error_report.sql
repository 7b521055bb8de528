WITH attempted AS (
    SELECT *, (SELECT count(*) FROM importfehler e WHERE e.order_id = o.order_id) AS attempts
    FROM order_doc o
    WHERE provider_id > 0
)
SELECT import_type,
    CASE WHEN erstellt_am BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR
        THEN date_trunc('month', erstellt_am)::DATE END AS created_month,
    count(*) AS count_orders,
    count(*) FILTER (attempts > 0) AS failed_orders,
    sum(attempts)::BIGINT AS failed_attempts,
    failed_orders / count_orders AS failure_share,
    coalesce(sum(net_amount) FILTER (
        attempts > 0 AND deleted = 0 AND in_progress = 0 AND coalesce(correction_id, 0) = 0
    ), 0)::DECIMAL(28, 2) AS blocked_net
FROM attempted
GROUP BY import_type, created_month
