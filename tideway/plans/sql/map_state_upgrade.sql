WITH cut AS (SELECT seq AS c FROM keyed_events ORDER BY seq LIMIT 1 OFFSET (SELECT (count(*) + 1) // 2 - 1 FROM keyed_events))
SELECT key_name, key_value, value, count(*) AS occurrences, max(CASE WHEN seq > c THEN seq END) AS last_seq
FROM keyed_events, cut GROUP BY key_name, key_value, value
