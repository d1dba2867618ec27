WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER k > 20000 AS apart
    FROM source_events WINDOW k AS (PARTITION BY key_name, key_value ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(coalesce(apart, false)::INT) OVER (PARTITION BY key_name, key_value ORDER BY timestamp) AS session FROM gaps
)
SELECT key_name, key_value, min(timestamp) AS session_start, max(timestamp) + 20000 AS session_end,
       count(*) AS count, sum(value::BIGINT)::DOUBLE / count(*) AS mean_value
FROM numbered GROUP BY key_name, key_value, session
