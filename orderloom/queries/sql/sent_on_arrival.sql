-- The rows of `requests` that are sent when they are decided in line order.
WITH RECURSIVE queue AS (
    SELECT line_id, host, alert_key, ts, cooldown_seconds,
        row_number() OVER (PARTITION BY host, alert_key ORDER BY line_id) AS turn
    FROM requests
),
decided AS (
    SELECT *, true AS sent, ts AS stamp FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, epoch(q.ts - d.stamp) NOT BETWEEN 0 AND q.cooldown_seconds - 1,
        if(epoch(q.ts - d.stamp) BETWEEN 0 AND q.cooldown_seconds - 1, d.stamp, q.ts)
    FROM decided d JOIN queue q ON (q.host, q.alert_key, q.turn) = (d.host, d.alert_key, d.turn + 1)
)
FROM requests SEMI JOIN (FROM decided WHERE sent) USING (line_id, alert_key)
