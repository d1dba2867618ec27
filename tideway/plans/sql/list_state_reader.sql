-- Every value kept in each key's list state, with its position in arrival order.
SELECT key_name, key_value,
       row_number() OVER (PARTITION BY key_name, key_value ORDER BY seq) AS position,
       seq, value
FROM keyed_events
