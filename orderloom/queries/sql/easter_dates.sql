-- Easter of every Gregorian year by the epact, after Knuth, "The Art of Computer Programming" 1.3.2.
SELECT jahr::INT AS jahr, make_date(jahr, 3, 1) + (full_moon + 6 - (sunday + full_moon) % 7)::INT AS easter
FROM (
    SELECT
        range AS jahr,
        jahr % 19 + 1 AS golden,
        jahr // 100 + 1 AS century,
        3 * century // 4 - 12 AS dropped_leap_days,
        (8 * century + 5) // 25 - 5 AS moon_correction,
        5 * jahr // 4 - dropped_leap_days - 10 AS sunday,
        ((11 * golden + 20 + moon_correction - dropped_leap_days) % 30 + 30) % 30 AS raw_epact,
        raw_epact + (raw_epact = 24 OR (raw_epact = 25 AND golden > 11))::INT AS epact,
        CASE WHEN 44 - epact < 21 THEN 74 - epact ELSE 44 - epact END AS full_moon
    FROM range(1583, 10000)
)
