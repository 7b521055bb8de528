SELECT h.origin, h.snapshot_date, max(earlier.snapshot_date) AS previous_date,
    (h.snapshot_date - max(earlier.snapshot_date))::INT AS tage_seit_letztem
FROM kpi_historie h
JOIN kpi_historie earlier ON earlier.origin = h.origin AND earlier.snapshot_date < h.snapshot_date
GROUP BY h.origin, h.snapshot_date
HAVING tage_seit_letztem > 1
