"""Structured Streaming jobs: ingest, upsert and running reports.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point and resumes where it left off.

Two kinds of state are used:

* Aggregates over a bounded key set (funnel steps, hour windows behind a
  watermark) use Spark's own state store.
* Results keyed by sessions, users or order ids would need unbounded streaming
  state. Those jobs write each micro-batch's partial aggregate to a table
  partitioned by batch id instead; rewriting a batch's partition on replay is
  idempotent, and readers merge the partials (merge on read). The partial of a
  batch is already reduced per key, so the tables grow with the number of keys,
  not with the number of rows.
"""
