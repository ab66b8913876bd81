"""Structured Streaming forms of the jobs.

Every job reads a log folder (or one Parquet file) from its earliest record,
keeps its aggregates in the state store under a checkpoint, and publishes
into a work folder. Accepted records and rejects go to Spark's file sink,
which commits each micro-batch exactly once. Changelogs of aggregates (each
changed key's new value per micro-batch) are appended with their batch id;
a micro-batch replayed after a crash writes identical rows, so the
"latest value per key" view over the changelog is exact.
"""
