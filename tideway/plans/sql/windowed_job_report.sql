WITH placed AS (
    SELECT *, timestamp - timestamp % 20000 + 20000 AS window_end,
           ((10 * row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () + 1)::INT AS batch,
           max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM keyed_events
), judged AS (
    SELECT *, coalesce(progress >= window_end, false) AS late FROM placed
), batches AS (
    SELECT batch, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
           max(max(timestamp)) OVER (ORDER BY batch) AS progress_ts
    FROM judged GROUP BY batch
), windows AS (
    SELECT key_name, key_value, window_end, min(batch) AS first_batch FROM judged WHERE NOT late GROUP BY key_name, key_value, window_end
), closed AS (
    SELECT w.first_batch, (SELECT min(b.batch) FROM batches b WHERE b.progress_ts >= w.window_end) AS closing FROM windows w
)
SELECT batch, events, late_events,
       (SELECT count(*) FROM closed WHERE closing = b.batch) AS windows_emitted,
       (SELECT count(*) FROM closed WHERE first_batch <= b.batch AND (closing IS NULL OR closing > b.batch)) AS windows_open,
       progress_ts
FROM batches b
