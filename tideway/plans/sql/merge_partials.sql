-- Stored partial accumulators merged per key and window; retried copies count once.
WITH d AS (
  SELECT DISTINCT task_id, key_name, key_value, window_start, window_end, sum, count, max_ts
  FROM window_partials)
SELECT key_name, key_value, window_start, window_end,
       CAST(sum(sum) AS BIGINT) AS sum, CAST(sum(count) AS BIGINT) AS count, max(max_ts) AS max_ts,
       CASE WHEN sum(count) = 0 THEN NULL ELSE CAST(sum(sum) AS DOUBLE) / sum(count) END AS mean_value
FROM d
GROUP BY key_name, key_value, window_start, window_end
