SELECT seq, timestamp, key_name, key_value, count(*) OVER hour AS count,
       (sum(value::BIGINT) OVER hour)::DOUBLE / count(*) OVER hour AS mean_value
FROM keyed_events
WINDOW hour AS (PARTITION BY key_name, key_value ORDER BY timestamp RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
