WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY host, alert_key ORDER BY ts, line_id) AS turn
    FROM {{alert_requests}}
),
decided AS (
    SELECT *, 1 AS sent, ts AS last_sent_ts FROM requests WHERE turn = 1
    UNION ALL
    SELECT r.*, (epoch(r.ts - d.last_sent_ts) >= r.cooldown_seconds)::INT,
        if(epoch(r.ts - d.last_sent_ts) >= r.cooldown_seconds, r.ts, d.last_sent_ts)
    FROM decided d JOIN requests r ON (r.host, r.alert_key, r.turn) = (d.host, d.alert_key, d.turn + 1)
)
SELECT * EXCLUDE (turn) FROM decided
