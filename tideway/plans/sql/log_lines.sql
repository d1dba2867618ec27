-- Every event as one line at warn level.
SELECT seq, 'warn' AS level,
       'GenericKeyValue(' || CAST(timestamp AS VARCHAR) || ',KeyValue(' || key_name || ',' || key_value
       || '),' || CAST(value AS VARCHAR) || ')' AS line
FROM keyed_events
