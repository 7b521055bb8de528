WITH calendar AS (FROM {{dim_working_days}}),
orders AS (
    SELECT order_id, erstellt_am, f.payout_date AS due, working_days_nr AS first_day
    FROM {{fact_order}} f
    JOIN order_doc USING (order_id)
    ASOF JOIN calendar ON calendar.datum >= erstellt_am::DATE
    WHERE f.deleted = 0 AND year(erstellt_am) >= year($as_of) - 5 AND erstellt_am < $as_of
),
desk AS (
    SELECT greatest((count(*) + 19) // 20, 1) AS daily_capacity
    FROM orders
    WHERE erstellt_am >= (SELECT datum FROM calendar WHERE working_days_relative_to_today = -20)
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY volume_pct ORDER BY erstellt_am, order_id) AS turn
    FROM orders, desk, (VALUES (100), (125), (150), (200)) volumes(volume_pct)
),
served AS (
    SELECT *,
        max((first_day - 1) * daily_capacity * 100 - (turn - 1) * volume_pct)
            OVER (PARTITION BY volume_pct ORDER BY turn) + turn * volume_pct AS finished,
        (finished + daily_capacity * 100 - 1) // (daily_capacity * 100) AS last_day
    FROM turns
)
SELECT volume_pct, date_trunc('month', erstellt_am)::DATE AS created_month, daily_capacity,
    count(*) AS count_orders,
    count(*) FILTER (coalesce(datum, 'infinity') > due) AS late_orders,
    avg(last_day - first_day) AS mean_wait_days,
    max(last_day - first_day) AS max_wait_days
FROM served LEFT JOIN calendar ON working_days_nr = last_day
GROUP BY ALL
