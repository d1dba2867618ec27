"""tideway: keyed event-stream analytics on Apache Spark.

The library computes per-key running means and event-time tumbling-window
means (UTC and time-zone-aware) over keyed events, both on tables and on
Structured Streaming sources, decodes raw topic messages strictly, resumes
jobs from checkpoints, and exposes a job's saved state as DataFrames that can
be queried or used to seed a new job.

Sub-packages:

* ``functions``  -- column expressions (event time, window bounds, strict JSON
  decoding, record text).
* ``sources``    -- table readers with explicit schemas, the topic decoder, the
  synthetic event generator and ordered landing of tables for replay.
* ``operators``  -- DataFrame-to-DataFrame batch operators (combines, counted
  aggregates, windows, late-data replay, running means, logging taps).
* ``streaming``  -- checkpointed Structured Streaming jobs and the readers that
  turn their saved state back into tables.
* ``plans``      -- ready-made jobs over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
