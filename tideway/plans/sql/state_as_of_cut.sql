-- Per-key state of the running-mean job at the checkpoint taken at the median seq.
WITH c AS (SELECT median(seq) AS c FROM keyed_events)
SELECT key_name, key_value, CAST(sum(value) AS BIGINT) AS sum, count(*) AS count
FROM keyed_events
WHERE seq <= (SELECT c FROM c)
GROUP BY key_name, key_value
