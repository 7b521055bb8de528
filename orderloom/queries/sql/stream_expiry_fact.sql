SELECT order_id, provider_id, last_service_date, event_count, expired_at, days_until_expiry, expiry_status
FROM {{fact_expiry_calculation}}
