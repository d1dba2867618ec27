-- Mean per key and 20 s UTC window, stamped with the exclusive end.
SELECT key_name, key_value,
       timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM keyed_events
GROUP BY 1, 2, 3
