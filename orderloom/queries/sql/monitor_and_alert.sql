WITH requests AS (
    SELECT *, 3600 AS cooldown_seconds FROM {{threshold_breaches}} WHERE alert_key <> 'low_cache_hit'
)
SELECT line_id, alert_key, s.host, ts, value, redacted AS body
FROM {{sent_on_arrival}} s JOIN {{redact_secrets}} USING (line_id)
