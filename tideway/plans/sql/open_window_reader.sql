-- Open windows left in the windowed-mean job's state after all events.
WITH e AS (
  SELECT key_name, key_value, value, timestamp,
         timestamp - (((timestamp % 20000) + 20000) % 20000) AS window_start,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM keyed_events),
top AS (SELECT max(timestamp) AS m FROM keyed_events)
SELECT key_name, key_value, window_start, window_end, max(timestamp) AS timestamp,
       CAST(sum(value) AS BIGINT) AS sum, count(*) AS count,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM e
WHERE (progress_ts IS NULL OR progress_ts < window_end) AND window_end > (SELECT m FROM top)
GROUP BY key_name, key_value, window_start, window_end
