-- Event time from the payload's epoch milliseconds.
SELECT seq, make_timestamp(timestamp * 1000) AS event_time
FROM keyed_events
