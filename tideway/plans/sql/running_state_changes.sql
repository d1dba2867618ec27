-- State of every key after each of ten equal parts of the events that has one of its events.
WITH e AS (
  SELECT key_name, key_value, value,
         CAST((10 * row_number() OVER (ORDER BY seq) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS batch
  FROM keyed_events),
b AS (
  SELECT batch, key_name, key_value, sum(value) AS s, count(*) AS n
  FROM e GROUP BY batch, key_name, key_value)
SELECT batch, key_name, key_value, CAST(sum(s) OVER k AS BIGINT) AS sum, CAST(sum(n) OVER k AS BIGINT) AS count,
       CAST(sum(s) OVER k AS DOUBLE) / sum(n) OVER k AS mean_value
FROM b
WINDOW k AS (PARTITION BY key_name, key_value ORDER BY batch)
