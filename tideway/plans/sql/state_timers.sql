-- Pending timers of the open windows: one per window, 1 ms before its end.
WITH e AS (
  SELECT key_name, key_value,
         timestamp - (((timestamp % 20000) + 20000) % 20000) AS window_start,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM keyed_events),
top AS (SELECT max(timestamp) AS m FROM keyed_events)
SELECT DISTINCT key_name, key_value, window_start, window_end, window_end - 1 AS timer_ms
FROM e
WHERE (progress_ts IS NULL OR progress_ts < window_end) AND window_end > (SELECT m FROM top)
