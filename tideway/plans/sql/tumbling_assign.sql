-- 20 s UTC tumbling window of each event (floor alignment).
SELECT seq,
       timestamp - (((timestamp % 20000) + 20000) % 20000) AS window_start,
       timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end
FROM keyed_events
