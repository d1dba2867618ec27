WITH a AS (SELECT DISTINCT key_name, key_value, sum, count FROM state_export WHERE snapshot_batch = 118),
     b AS (SELECT DISTINCT key_name, key_value, sum, count FROM state_export WHERE snapshot_batch = 472)
SELECT coalesce(a.key_name, b.key_name) AS key_name, coalesce(a.key_value, b.key_value) AS key_value,
       CASE WHEN a.key_name IS NULL THEN 'added' WHEN b.key_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.sum, b.count,
       (b.sum - coalesce(a.sum, 0))::DOUBLE / nullif(b.count - coalesce(a.count, 0), 0) AS mean_since
FROM a FULL JOIN b ON a.key_name = b.key_name AND a.key_value = b.key_value
WHERE a.key_name IS NULL OR b.key_name IS NULL OR a.sum <> b.sum OR a.count <> b.count
