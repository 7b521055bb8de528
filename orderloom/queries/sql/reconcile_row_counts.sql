SELECT coalesce(s.month, t.month) AS created_month,
    coalesce(s.orders, 0) AS source_rows, coalesce(t.orders, 0) AS target_rows,
    coalesce(s.net, 0)::DECIMAL(28, 2) AS source_net, coalesce(t.net, 0)::DECIMAL(28, 2) AS target_net,
    CASE WHEN source_rows <> target_rows THEN 'ROWS_DIFFER'
        WHEN source_net <> target_net THEN 'AMOUNT_DIFFERS' ELSE 'OK' END AS status
FROM (
    SELECT date_trunc('month', erstellt_am)::DATE AS month, count(*) AS orders, sum(net_amount) AS net
    FROM {{stream_order_sync}} GROUP BY ALL) s
FULL JOIN (
    SELECT date_trunc('month', erstellt_am)::DATE AS month, count(*) AS orders, sum(net_amount) AS net
    FROM order_doc GROUP BY ALL) t ON s.month IS NOT DISTINCT FROM t.month
