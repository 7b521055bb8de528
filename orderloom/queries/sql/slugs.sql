-- The rows of `names` with the `slug` of their `name`.
SELECT *, lower(trim(regexp_replace(
    regexp_replace(translate(name, 'äöüÄÖÜ', 'aouaou'), '[ßẞ]', 'ss', 'g'), '[^A-Za-z0-9]+', '-', 'g'), '-')) AS slug
FROM names
