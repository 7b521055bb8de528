WITH lines AS (FROM {{document_lines}}),
headings AS (
    SELECT path, regexp_extract(text, '^#+[[:space:]](.*)', 1) AS title,
        regexp_extract(title, '\{#([^}]+)\}[[:space:]]*$', 1) AS explicit_id
    FROM lines
),
names AS (
    SELECT path, if(explicit_id = '', title, split_part(title, '{#', 1)) AS name FROM headings
    UNION ALL SELECT path, explicit_id FROM headings
    UNION ALL SELECT path, unnest(regexp_extract_all(text, 'id="([^"]*)"', 1)) FROM lines
)
SELECT DISTINCT path, slug AS anchor FROM {{slugs}} WHERE slug <> ''
