-- Latest timestamp and summed value per key.
SELECT key_name, key_value, max(timestamp) AS timestamp, CAST(sum(value) AS BIGINT) AS value_sum
FROM keyed_events
GROUP BY key_name, key_value
