SELECT
    greatest(sum(rest) FILTER (invoice_print_date = $as_of), 0)::BIGINT AS d0_heute,
    greatest(sum(rest) FILTER (working_days_relative BETWEEN 0 AND 2), 0)::BIGINT AS d1_naechste_3_tage,
    greatest(sum(rest) FILTER (working_days_relative BETWEEN 0 AND 5), 0)::BIGINT AS d2_naechste_6_tage,
    coalesce(sum(greatest(rest, 0)), 0)::BIGINT AS d3_gesamt,
    0::DECIMAL(18, 2) AS estimated_gross_sum,
    0::DECIMAL(18, 2) AS durchschnitt_pro_order
FROM {{kpi_capture_status}}
WHERE invoice_print_date >= $as_of
