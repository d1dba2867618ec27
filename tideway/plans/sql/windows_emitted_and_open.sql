-- Per key and window over non-late events: mean and whether the window is still open.
WITH e AS (
  SELECT key_name, key_value, value,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM keyed_events),
top AS (SELECT max(timestamp) AS m FROM keyed_events)
SELECT key_name, key_value, window_end,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value,
       window_end > (SELECT m FROM top) AS is_open
FROM e
WHERE progress_ts IS NULL OR progress_ts < window_end
GROUP BY key_name, key_value, window_end
