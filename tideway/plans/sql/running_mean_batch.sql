-- Per event, its key's mean so far in arrival order.
SELECT seq, timestamp, key_name, key_value,
       CAST(sum(value) OVER w AS DOUBLE) / count(*) OVER w AS mean_value
FROM keyed_events
WINDOW w AS (PARTITION BY key_name, key_value ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
