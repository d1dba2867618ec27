-- Events whose window was still open when they arrived.
WITH e AS (
  SELECT seq,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM keyed_events)
SELECT seq, window_end FROM e
WHERE progress_ts IS NULL OR progress_ts < window_end
