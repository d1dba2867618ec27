WITH received AS (
    SELECT topic, part_id, msg_offset, min(broker_time) AT TIME ZONE 'UTC' AS broker_time FROM topic_messages GROUP BY topic, part_id, msg_offset
), pairs AS (
    SELECT *, lead(msg_offset) OVER p AS next_offset, lead(broker_time) OVER p AS next_time
    FROM received WINDOW p AS (PARTITION BY topic, part_id ORDER BY msg_offset)
)
SELECT topic, part_id, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS missing, broker_time AS before_time, next_time AS after_time
FROM pairs WHERE next_offset > msg_offset + 1
