-- Sum, count and mean per key.
SELECT key_name, key_value, CAST(sum(value) AS BIGINT) AS sum, count(*) AS count,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM keyed_events
GROUP BY key_name, key_value
