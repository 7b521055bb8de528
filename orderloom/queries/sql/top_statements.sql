SELECT
    row_number() OVER (
        ORDER BY (sum(duration_ms) * 1000000)::HUGEINT * 1000000000000 // count(*) DESC, statement)::INT AS slow_rank,
    statement, count(*) AS calls, sum(duration_ms)::DOUBLE AS total_time_ms,
    sum(duration_ms)::DOUBLE / count(*) AS mean_time_ms, max(duration_ms)::DOUBLE AS max_time_ms
FROM {{statement_calls}}
GROUP BY statement
QUALIFY slow_rank <= 10
