-- Stored partial accumulators carried into a windowed aggregate over all events.
WITH d AS (
  SELECT DISTINCT task_id, key_name, key_value, window_start, window_end, sum, count, max_ts
  FROM window_partials),
e AS (
  SELECT key_name, key_value,
         timestamp - (((timestamp % 20000) + 20000) % 20000) AS window_start,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         CAST(value AS BIGINT) AS sum, 1 AS count, timestamp AS max_ts
  FROM keyed_events),
u AS (
  SELECT key_name, key_value, window_start, window_end, sum, count, max_ts FROM d
  UNION ALL
  SELECT key_name, key_value, window_start, window_end, sum, count, max_ts FROM e)
SELECT key_name, key_value, window_start, window_end,
       CAST(sum(sum) AS BIGINT) AS sum, CAST(sum(count) AS BIGINT) AS count, max(max_ts) AS max_ts,
       CASE WHEN sum(count) = 0 THEN NULL ELSE CAST(sum(sum) AS DOUBLE) / sum(count) END AS mean_value
FROM u
GROUP BY key_name, key_value, window_start, window_end
