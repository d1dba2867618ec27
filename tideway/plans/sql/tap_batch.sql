-- A tap passes every row on unchanged.
SELECT seq, timestamp, key_name, key_value, value, zone, source_part FROM keyed_events
