WITH lines AS (
    SELECT *,
        regexp_extract_all(text[22:], ' ([A-Z][A-Z0-9_]*)=("[^"]*"|[^ ]*)', 1) AS metrics,
        regexp_extract_all(text[22:], ' ([A-Z][A-Z0-9_]*)=("[^"]*"|[^ ]*)', 2) AS written
    FROM {{stamped_lines}}
    WHERE log_name = 'metrics'
),
pairs AS (
    SELECT line_id, generate_subscripts(metrics, 1)::INT AS pair_no, host, ts, unnest(metrics) AS metric,
        regexp_replace(unnest(written), '^"([^"]*)"$', '\1') AS raw
    FROM lines
)
SELECT line_id, pair_no, host, ts, metric,
    nullif(regexp_extract(raw, '^(-?[0-9]+(?:\.[0-9]+)?)[ ]?([A-Za-z%/]*)$', 1), '')::DOUBLE AS value,
    nullif(regexp_extract(raw, '^(-?[0-9]+(?:\.[0-9]+)?)[ ]?([A-Za-z%/]*)$', 2), '') AS unit,
    raw
FROM pairs
