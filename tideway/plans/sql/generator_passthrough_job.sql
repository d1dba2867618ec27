-- The generator job passes every record through unchanged.
SELECT gen_seq, key, value FROM generated_events
