WITH expiring AS (
    SELECT order_id, expired_at, ohne_insurer_invoice = 1 AS unbilled, net_amount
    FROM {{fact_expiry_calculation}} JOIN order_doc USING (order_id)
),
days AS (
    SELECT expired_at, count(order_id) AS count_orders,
        coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net_sum,
        count(*) FILTER (unbilled) AS unbilled_orders,
        coalesce(sum(net_amount) FILTER (unbilled), 0)::DECIMAL(28, 2) AS unbilled_net
    FROM (SELECT $as_of + range::INT AS expired_at FROM range(181))
    LEFT JOIN expiring USING (expired_at)
    GROUP BY expired_at
)
SELECT *, (sum(unbilled_net) OVER (ORDER BY expired_at))::DECIMAL(28, 2) AS cumulative_unbilled_net
FROM days
