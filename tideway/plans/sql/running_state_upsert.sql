-- Snapshot 472 of the exported state plus every event, per key.
WITH u AS (
  SELECT key_name, key_value, sum, count FROM state_export WHERE snapshot_batch = 472
  UNION ALL
  SELECT key_name, key_value, CAST(value AS BIGINT), 1 FROM keyed_events)
SELECT key_name, key_value, CAST(sum(sum) AS BIGINT) AS sum, CAST(sum(count) AS BIGINT) AS count,
       CAST(sum(sum) AS DOUBLE) / sum(count) AS mean_value
FROM u
GROUP BY key_name, key_value
