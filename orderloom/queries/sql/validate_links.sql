WITH RECURSIVE names AS (
    SELECT l.*, area, regexp_extract(target, '#(.*)', 1) AS name,
        string_split(
            if(starts_with(target, '/'), 'docs/', regexp_replace(path, '[^/]*$', ''))
            || regexp_replace(target, '#[^#]*$', ''), '/') AS segments
    FROM {{extract_links}} l JOIN doc_file USING (path)
    WHERE skipped = 0
),
walks AS (
    SELECT DISTINCT segments, 0 AS taken, []::VARCHAR[] AS folders FROM names
    UNION ALL
    SELECT segments, taken + 1, CASE
        WHEN segments[taken + 1] IN ('', '.') THEN folders
        WHEN segments[taken + 1] <> '..' THEN list_append(folders, segments[taken + 1])
        WHEN len(folders) > 0 THEN folders[:len(folders) - 1] END
    FROM walks
    WHERE taken < len(segments) AND folders IS NOT NULL
),
resolved AS (
    SELECT s.*, if(starts_with(target, '#'), path, array_to_string(folders, '/')) AS resolved_path
    FROM {{slugs}} s LEFT JOIN walks w ON w.segments = s.segments AND taken = len(w.segments)
)
SELECT path, line, link_no, target, resolved_path,
    CASE
        WHEN NOT EXISTS (FROM doc_file f WHERE f.path = r.resolved_path) THEN 'broken'
        WHEN slug = '' OR EXISTS (
            FROM {{anchor_index}} a
            WHERE a.path = r.resolved_path AND (
                anchor = slug
                OR (regexp_matches(slug, '^\d\d+-') AND anchor = slug[1] || '-' || slug[2:])
                OR (NOT regexp_matches(slug, '^\d+-\d+-') AND regexp_extract(anchor, '^\d+-\d+-(.*)', 1) = slug))
        ) THEN 'valid'
        WHEN starts_with(target, '#') THEN 'broken'
        ELSE 'warning'
    END AS status,
    if(starts_with(resolved_path, 'docs/' || area), 0, 1) AS is_external,
    (len(string_split(target, '../')) > 6)::INT AS is_deep,
    if(contains(resolved_path, '/archive/'), 1, 0) AS is_archive
FROM resolved r
