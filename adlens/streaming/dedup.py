"""Continuous de-duplication of the impression feed.

Copies of an element share (source_file, record_no, landed_at): a streaming
de-duplication on those columns drops them as they arrive. There is no
watermark: it would drop whole late rows, not only copies. The keys seen so far
stay in RocksDB on the executors' disks.
A later delivery of a file replaces its earlier ones: every delivery is kept
in the append-only table and readers take each file's latest delivery, so the
table never needs rewriting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.quality import deduplicate_log
from adlens.streaming.sources import IMPRESSION_LOG_SCHEMA, landing_stream, run_until_caught_up, state_on_disk

KEY = ["source_file", "record_no", "landed_at"]


def deduplicate_continuously(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Append each distinct delivered element once to ``out_dir/elements``, however late it lands."""
    rows = landing_stream(spark, landing_dir, IMPRESSION_LOG_SCHEMA, max_files)
    unique = rows.dropDuplicates(KEY)
    writer = (
        unique.writeStream.format("parquet")
        .option("path", f"{out_dir}/elements")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/elements")
        .outputMode("append")
    )
    with state_on_disk(spark):
        run_until_caught_up(writer)


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each file element once, from the latest delivery of its file."""
    return deduplicate_log(spark.read.schema(IMPRESSION_LOG_SCHEMA).parquet(f"{out_dir}/elements"))
