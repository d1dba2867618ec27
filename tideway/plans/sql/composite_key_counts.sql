-- Rows per composite key.
SELECT key_name, key_value, count(*) AS count
FROM keyed_events
GROUP BY key_name, key_value
