-- Running means over all events up to the median seq and the later ones that are no redelivery.
WITH c AS (SELECT quantile_disc(seq, 0.5) AS c FROM keyed_events),
e AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, key_name, key_value, value, source_part ORDER BY seq) AS copy
  FROM keyed_events)
SELECT seq, timestamp, key_name, key_value,
       CAST(sum(value) OVER k AS DOUBLE) / count(*) OVER k AS mean_value
FROM e
WHERE copy = 1 OR seq <= (SELECT c FROM c)
WINDOW k AS (PARTITION BY key_name, key_value ORDER BY seq)
