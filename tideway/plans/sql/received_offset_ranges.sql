-- Unbroken ranges of offsets on the event topic
SELECT part_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages
FROM (
    SELECT part_id, msg_offset, msg_offset - row_number() OVER (PARTITION BY part_id ORDER BY msg_offset) AS run
    FROM (SELECT DISTINCT part_id, msg_offset FROM topic_messages WHERE topic = 'device-metrics')
)
GROUP BY part_id, run
