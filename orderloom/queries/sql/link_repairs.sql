WITH files AS (SELECT path AS file, lower(regexp_extract(path, '[^/]*$')) AS name FROM doc_file),
dead AS (
    SELECT *,
        (SELECT min(file) FROM files WHERE lower(file) = lower(resolved_path) HAVING count(*) = 1)
            AS other_case,
        (SELECT min(file) FROM files WHERE name = lower(regexp_extract(resolved_path, '[^/]*$'))
            HAVING count(*) = 1) AS same_name
    FROM {{validate_links}}
    WHERE ends_with(lower(resolved_path), '.md') AND NOT contains(target, '://')
        AND resolved_path NOT IN (SELECT file FROM files)
)
SELECT path, line, link_no, target,
    CASE WHEN other_case IS NOT NULL THEN 'case' WHEN same_name IS NOT NULL THEN 'moved'
        ELSE 'todo' END AS repair,
    if(starts_with(meant, 'docs/'), meant[5:], repeat('../', len(split(path, '/')) - 1) || meant)
        || regexp_extract(target, '(?s)#.*') AS new_target
FROM (SELECT *, coalesce(other_case, same_name) AS meant FROM dead)
