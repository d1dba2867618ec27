-- Texts of each name concatenated in arrival order.
SELECT key_name, string_agg(key_value, '' ORDER BY seq) AS combined
FROM keyed_events
GROUP BY key_name
