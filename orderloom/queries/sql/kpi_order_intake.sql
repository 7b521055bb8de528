SELECT *,
    coalesce(sum(sorting) OVER (ORDER BY datum ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)::BIGINT
        AS e1_vorheriger_tag,
    sum(sorting) OVER (ORDER BY datum ROWS 2 PRECEDING)::BIGINT AS e2_letzte_3_tage
FROM (
    SELECT datum, working_days_relative_to_today, coalesce(sorting, 0) AS sorting
    FROM {{dim_working_days}}
    LEFT JOIN {{kpi_order_sorting}} ON intake_date = datum
    WHERE working_days_relative_to_today BETWEEN -30 AND -1
)
