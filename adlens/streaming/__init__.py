"""Continuous jobs on Structured Streaming.

Sources are landing folders of Parquet files read as streams. Sinks are
exactly-once: Spark's file sink for append-only tables, and per-micro-batch
folders for tables of running values, where a replayed batch finds its folder
committed and writes nothing. Readers resolve the latest value per key, so a
table always reads as of its last committed batch.
"""
