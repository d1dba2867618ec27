-- Generator records combined per key by adding values.
SELECT key, CAST(sum(value) AS BIGINT) AS value_sum
FROM generated_events
GROUP BY key
