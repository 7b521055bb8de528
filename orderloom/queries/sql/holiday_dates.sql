SELECT jahr, holiday, coalesce(make_date(jahr, month, day), easter + after_easter) AS datum
FROM {{easter_dates}}, (VALUES
    ('Neujahr', 1, 1, NULL),
    ('Tag der Arbeit', 5, 1, NULL),
    ('Tag der Deutschen Einheit', 10, 3, NULL),
    ('Reformationstag', 10, 31, NULL),
    ('1. Weihnachtstag', 12, 25, NULL),
    ('2. Weihnachtstag', 12, 26, NULL),
    ('Karfreitag', NULL, NULL, -2),
    ('Ostermontag', NULL, NULL, 1),
    ('Christi Himmelfahrt', NULL, NULL, 39),
    ('Pfingstmontag', NULL, NULL, 50)
) AS h(holiday, month, day, after_easter)
