SELECT
    ['file', 'area', NULL, 'total'][grouping(area, path) + 1] AS level,
    coalesce(path, area, 'all') AS name,
    count(path) AS files,
    coalesce(sum(c.links), 0)::BIGINT AS links,
    coalesce(sum(c.links - c.broken), 0)::BIGINT AS valid_links,
    coalesce(sum(c.broken), 0)::BIGINT AS broken_links,
    coalesce(sum(c.warnings), 0)::BIGINT AS warnings,
    coalesce(sum(c.deep), 0)::BIGINT AS deep_paths,
    coalesce(sum(s.skipped), 0)::BIGINT AS skipped_urls,
    coalesce(100 * sum(c.links - c.broken) // sum(c.links), 0)::INT AS success_rate
FROM (FROM doc_file WHERE ends_with(path, '.md') AND area IS NOT NULL AND text IS NOT NULL)
LEFT JOIN (
    SELECT path, count(*) AS links, count(*) FILTER (status = 'broken') AS broken,
        count(*) FILTER (status = 'warning') AS warnings, sum(is_deep) AS deep
    FROM {{validate_links}} GROUP BY path) c USING (path)
LEFT JOIN (SELECT path, sum(skipped) AS skipped FROM {{extract_links}} GROUP BY path) s USING (path)
GROUP BY ROLLUP (area, path)
