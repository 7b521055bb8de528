WITH RECURSIVE pages AS (SELECT path, area FROM doc_file WHERE ends_with(path, '.md')),
edges AS (
    SELECT DISTINCT path AS source, resolved_path AS target
    FROM {{validate_links}}
    WHERE status <> 'broken' AND resolved_path <> path AND resolved_path IN (SELECT path FROM pages)
),
reached(path, hops) USING KEY (path) AS (
    SELECT path, 0 FROM pages WHERE area = 'entry-points'
    UNION ALL
    SELECT DISTINCT target, hops + 1
    FROM reached JOIN edges ON source = reached.path
    WHERE target NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, area, (SELECT count(*) FROM edges WHERE target = pages.path) AS inbound_pages, hops
FROM pages LEFT JOIN reached USING (path)
