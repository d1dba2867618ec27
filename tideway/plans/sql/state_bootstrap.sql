-- Running mean seeded from snapshot 472 of the exported state.
WITH s AS (SELECT key_name, key_value, sum, count FROM state_export WHERE snapshot_batch = 472)
SELECT e.seq, e.timestamp, e.key_name, e.key_value,
       (CAST(coalesce(s.sum, 0) AS DOUBLE) + sum(e.value) OVER w) / (coalesce(s.count, 0) + count(*) OVER w) AS mean_value
FROM keyed_events e LEFT JOIN s ON e.key_name = s.key_name AND e.key_value = s.key_value
WINDOW w AS (PARTITION BY e.key_name, e.key_value ORDER BY e.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
