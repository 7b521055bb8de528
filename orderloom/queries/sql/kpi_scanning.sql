SELECT
    greatest(sum(pending_scan) FILTER (working_days_relative BETWEEN 1 AND 3), 0)::BIGINT AS s1_naechste_3_tage,
    greatest(sum(pending_scan) FILTER (working_days_relative BETWEEN 1 AND 6), 0)::BIGINT AS s2_naechste_6_tage,
    coalesce(sum(greatest(pending_scan, 0)), 0)::BIGINT AS s3_gesamt,
    0 AS erster_tag_mit_backlog,
    0 AS count_tage_mit_backlog
FROM {{kpi_capture_status}}
WHERE invoice_print_date > $as_of
