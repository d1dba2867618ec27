-- Windows with late events: mean of the other events, mean of all, and the numbers of both.
WITH e AS (
  SELECT key_name, key_value, value,
         timestamp - (((timestamp % 20000) + 20000) % 20000) + 20000 AS window_end,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
  FROM keyed_events),
f AS (SELECT *, coalesce(progress >= window_end, false) AS late FROM e)
SELECT key_name, key_value, window_end,
       CAST(sum(value) FILTER (NOT late) AS DOUBLE) / nullif(count(*) FILTER (NOT late), 0) AS published_mean,
       CAST(sum(value) AS DOUBLE) / count(*) AS corrected_mean,
       count(*) FILTER (late) AS late_count, count(*) AS count
FROM f
GROUP BY key_name, key_value, window_end
HAVING count(*) FILTER (late) > 0
