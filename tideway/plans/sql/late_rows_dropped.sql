-- Events dropped as late, with the progress that closed their window.
WITH e AS (
  SELECT seq, timestamp, key_name, key_value, value,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM keyed_events)
SELECT seq, timestamp, key_name, key_value, value, window_end, progress_ts FROM e
WHERE progress_ts >= window_end
