SELECT h.jahr, h.holiday, h.datum,
    (SELECT count(*) FROM appointment a WHERE a.datum::DATE = h.datum) AS appointments
FROM {{holiday_dates}} h
WHERE h.jahr IN (SELECT year(datum) FROM appointment)
