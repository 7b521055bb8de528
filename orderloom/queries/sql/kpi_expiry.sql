SELECT
    $as_of AS abfragedatum,
    last_day($as_of) AS monatsende,
    (SELECT count(*) FROM {{dim_working_days}} WHERE datum > $as_of AND datum <= last_day($as_of))::INT
        AS working_days_to_month_end,
    count(*) FILTER (this_month) AS expiringe_vo_gesamt,
    count(*) FILTER (this_month AND unbilled) AS d4_expiringe_vo_ohne_kr,
    count(*) FILTER (days BETWEEN 0 AND 20) AS kritisch_naechste_20_tage,
    count(*) FILTER (days BETWEEN 21 AND 30) AS warnung_naechste_30_tage,
    count(*) FILTER (days BETWEEN 0 AND 20 AND unbilled) AS kritisch_ohne_kr,
    sum((days < 0)::INT)::BIGINT AS bereits_expired,
    avg(days) FILTER (days >= 0) AS durchschnitt_days_until_expiry
FROM (
    SELECT days_until_expiry AS days, ohne_insurer_invoice = 1 AS unbilled,
        expired_at > $as_of AND expired_at <= last_day($as_of) AS this_month
    FROM {{fact_expiry_calculation}}
    WHERE order_id_deleted = 0
)
