"""Continuous alerts when an impression id appears in a second segment.

A table remembers when each id first landed in each of its segments. An id is
reported once, in the micro-batch that brings its second segment. How many
segments it has by now, and when the second one landed, follows from the first
table when alerts are read, so later segments and earlier landings that arrive
late need no further alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.operators.clean import clean_impressions
from adlens.operators.diagnostics import conflict_detection_times
from adlens.streaming import sinks
from adlens.streaming.sources import IMPRESSION_LOG_SCHEMA, landing_stream, run_until_caught_up

LANDINGS_SCHEMA = "id string, app_id int, country_code string, landed_at timestamp"
ALERT_SCHEMA = "id string"


def _landings(spark: SparkSession, out_dir: str, ids: DataFrame, upto: int | None = None) -> DataFrame:
    """First landings of ``ids`` in each segment, per micro-batch."""
    rows = sinks.read_batches(spark, f"{out_dir}/landings", LANDINGS_SCHEMA, upto).drop(sinks.BATCH_COLUMN)
    return rows.join(ids, "id", "left_semi")


def watch_conflicts(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Append each id that is found in a second segment to ``out_dir/alerts``, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        first = batch.groupBy("id", *SEGMENT).agg(F.min("landed_at").alias("landed_at"))
        sinks.batch_folder_writer(f"{out_dir}/landings")(first, batch_id)
        written = own.read.schema(LANDINGS_SCHEMA).parquet(f"{out_dir}/landings/{sinks.BATCH_COLUMN}={batch_id}")
        conflicts = conflict_detection_times(_landings(own, out_dir, written.select("id").distinct(), batch_id)).select("id")
        known = sinks.read_batches(own, f"{out_dir}/alerts", ALERT_SCHEMA, batch_id - 1).select("id")
        sinks.batch_folder_writer(f"{out_dir}/alerts")(conflicts.join(known, "id", "left_anti"), batch_id)

    rows = clean_impressions(landing_stream(spark, landing_dir, IMPRESSION_LOG_SCHEMA, max_files)).where("id is not null")
    run_until_caught_up(rows.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/alerts"))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert: segments so far and when the second one landed."""
    alerts = sinks.read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA).select("id")
    return conflict_detection_times(_landings(spark, out_dir, alerts))
