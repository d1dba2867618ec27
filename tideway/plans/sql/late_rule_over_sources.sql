-- Every source's progress and latest arrival at every row, then the lowest progress of the active ones.
WITH grid AS (
    SELECT e.arrival_seq, e.arrived_ms, s.source_id
    FROM source_events e CROSS JOIN (SELECT DISTINCT source_id FROM source_events) s
), sources AS (
    SELECT g.arrival_seq, g.arrived_ms,
           max(e.timestamp) OVER upto AS own,
           max(e.arrived_ms) OVER upto AS latest
    FROM grid g
    LEFT JOIN source_events e ON e.arrival_seq = g.arrival_seq AND e.source_id = g.source_id
    WINDOW upto AS (PARTITION BY g.source_id ORDER BY g.arrival_seq)
), lowest AS (
    SELECT arrival_seq, min(own) AS own FROM sources WHERE latest >= arrived_ms - 10000 GROUP BY arrival_seq
), judged AS (
    SELECT e.arrival_seq, e.timestamp - e.timestamp % 20000 + 20000 AS window_end,
           max(l.own) OVER (ORDER BY e.arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
    FROM source_events e JOIN lowest l USING (arrival_seq)
)
SELECT arrival_seq, window_end, progress_ts, coalesce(progress_ts >= window_end, false) AS is_late FROM judged
