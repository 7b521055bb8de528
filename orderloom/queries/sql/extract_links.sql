WITH RECURSIVE lines AS (FROM {{document_lines}} WHERE ends_with(path, '.md') AND area IS NOT NULL),
marks AS (
    SELECT path, line, regexp_extract(text, '^[[:space:]]{0,3}(`{3,}|~{3,})', 1) AS run,
        regexp_full_match(text, '[[:space:]]{0,3}(`{3,}|~{3,})[[:space:]]*') AS bare
    FROM lines
    WHERE run <> ''
),
possible_blocks AS (
    SELECT o.path, o.line AS opens, coalesce(min(c.line), 2147483647) AS closes
    FROM marks o
    LEFT JOIN marks c ON c.path = o.path AND c.line > o.line AND c.bare AND starts_with(c.run, o.run)
    GROUP BY o.path, o.line
),
blocks AS (
    SELECT path, min(opens) AS opens, arg_min(closes, opens) AS closes FROM possible_blocks GROUP BY path
    UNION ALL
    SELECT p.path, min(p.opens), arg_min(p.closes, p.opens)
    FROM blocks b JOIN possible_blocks p ON p.path = b.path AND p.opens > b.closes
    GROUP BY p.path
),
prose AS (
    SELECT path, line, list_filter(
        regexp_extract_all(regexp_replace(text, '`[^`]*`', '', 'g'), '\[[^\]]*\]\(([^)]*)\)', 1),
        lambda target: target <> '') AS targets
    FROM lines l
    WHERE NOT EXISTS (FROM blocks b WHERE b.path = l.path AND l.line BETWEEN opens AND closes)
)
SELECT *, regexp_matches(target, '^(http://|https://|ftp://|mailto:)')::INT AS skipped
FROM (SELECT path, line, generate_subscripts(targets, 1)::INT AS link_no, unnest(targets) AS target FROM prose)
