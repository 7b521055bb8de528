WITH days AS (
    SELECT datum
    FROM (SELECT make_date(year($as_of) - 5, 1, 1) + range::INT AS datum FROM range(3651))
    WHERE isodow(datum) <= 5 AND datum NOT IN (SELECT datum FROM {{holiday_dates}})
)
SELECT
    datum,
    strftime(datum, '%Y%m%d')::INT AS date_key,
    year(datum)::INT AS jahr,
    month(datum)::INT AS monat,
    day(datum)::INT AS tag,
    quarter(datum)::INT AS quartal,
    week(datum)::INT AS kalenderwoche,
    ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag'][isodow(datum)] AS wochentag,
    isodow(datum)::INT + 1 AS wochentag_nr,
    row_number() OVER (ORDER BY datum)::INT AS working_days_nr,
    (count(*) FILTER (datum > $as_of) OVER (ORDER BY datum)
        - count(*) FILTER (datum < $as_of) OVER (ORDER BY datum DESC))::INT
        AS working_days_relative_to_today,
    (datum < $as_of)::INT AS is_vergangen,
    (datum = $as_of)::INT AS is_heute,
    (datum > $as_of)::INT AS is_zukunft,
    last_day(datum) AS monatsende,
    (datum = last_day(datum))::INT AS is_monatsende,
    row_number() OVER (PARTITION BY last_day(datum) ORDER BY datum DESC)::INT - 1
        AS working_days_to_month_end
FROM days
