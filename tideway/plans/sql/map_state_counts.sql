-- Occurrences of each value per key, as kept in map state.
SELECT key_name, key_value, value, count(*) AS occurrences
FROM keyed_events
GROUP BY key_name, key_value, value
