WITH requests AS (FROM {{alert_requests}})
FROM {{sent_on_arrival}}
