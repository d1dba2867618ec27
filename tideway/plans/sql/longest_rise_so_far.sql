WITH steps AS (
    SELECT *, coalesce(value > lag(value) OVER k, false) AS rises
    FROM keyed_events WINDOW k AS (PARTITION BY key_name, key_value ORDER BY seq)
), rises AS (
    SELECT *, sum((NOT rises)::INT) OVER (PARTITION BY key_name, key_value ORDER BY seq) AS rise FROM steps
), lengths AS (
    SELECT *, row_number() OVER (PARTITION BY key_name, key_value, rise ORDER BY seq) AS current_rise FROM rises
)
SELECT seq, key_name, key_value, value, current_rise,
       max(current_rise) OVER (PARTITION BY key_name, key_value ORDER BY seq) AS longest_rise
FROM lengths
