SELECT
    invoice_id AS invoice_insurer_id,
    rnr AS invoicesnummer,
    datum::DATE AS invoice_date,
    year(datum)::INT AS invoice_jahr,
    month(datum)::INT AS invoice_month,
    quarter(datum)::INT AS invoice_quartal,
    status,
    CASE WHEN status BETWEEN 1 AND 3 THEN ['Neu/Unbestaetigt', 'Bestaetigt', 'Bezahlt'][status]
        ELSE 'Status ' || status END AS status_label,
    net_amount,
    istdeleted,
    coalesce(correction_id, 0) AS correction_id,
    if(correction_id > 0, 1, 0) AS is_correction,
    ($as_of - invoice_date)::INT AS days_old,
    CASE
        WHEN days_old > 90 OR days_old IS NULL THEN 'Ueber 90 Tage'
        WHEN days_old > 60 THEN '61-90 Tage'
        WHEN days_old > 30 THEN '31-60 Tage'
        WHEN days_old > 14 THEN '15-30 Tage'
        ELSE '0-14 Tage'
    END AS altersgruppe
FROM invoice
WHERE kind = 'insurer'
