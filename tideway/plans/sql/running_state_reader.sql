-- Per-key state of the running-mean job after all events.
SELECT key_name, key_value, CAST(sum(value) AS BIGINT) AS sum, count(*) AS count,
       'State successfully read.' AS status
FROM keyed_events
GROUP BY key_name, key_value
