-- Per key and 20 s window: number of events and the range (max - min) of their values.
SELECT key_name, key_value,
       timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
       count(*) AS count,
       CAST(max(value) AS BIGINT) - CAST(min(value) AS BIGINT) AS value_range
FROM keyed_events
GROUP BY 1, 2, 3
