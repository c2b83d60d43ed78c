"""Continuous cleaning of the click feed and its reject-rate monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.time import hour_start
from adlens.operators.clean import INVALID_IMPRESSION_ID, INVALID_REVENUE, accepted_clicks, judge_clicks, rejected_clicks
from adlens.streaming import sinks
from adlens.streaming.sources import CLICK_LOG_SCHEMA, landing_stream, run_until_caught_up

HOURLY_SCHEMA = "window_start timestamp, rows bigint, invalid_id bigint, invalid_revenue bigint"
ACCEPTED_SCHEMA = "impression_id string, revenue double, source_file string, record_no bigint, landed_at timestamp"
REJECTED_SCHEMA = (
    "impression_id string, revenue string, source_file string, record_no bigint, landed_at timestamp, reason string"
)


def clean_clicks_continuously(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Append accepted clicks to ``out_dir/accepted`` and rejects to ``out_dir/rejected``.

    Each row is judged alone, so the job is stateless; the file sinks record
    committed batches in their own logs, so a restart neither loses nor
    repeats a row.
    """
    judged = judge_clicks(landing_stream(spark, landing_dir, CLICK_LOG_SCHEMA, max_files))
    for name, rows in (("accepted", accepted_clicks(judged)), ("rejected", rejected_clicks(judged))):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
        run_until_caught_up(writer)


def read_accepted_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{out_dir}/accepted")


def read_rejected_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{out_dir}/rejected")


def monitor_reject_rates(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Keep rows and rejects per landing hour up to date in ``out_dir/hourly``.

    A streaming aggregation keyed by hour (one small state row per hour) emits
    the hours it changed; each micro-batch of changes lands in its own folder.
    """
    judged = judge_clicks(landing_stream(spark, landing_dir, CLICK_LOG_SCHEMA, max_files))
    hourly = judged.groupBy(hour_start("landed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == INVALID_IMPRESSION_ID).alias("invalid_id"),
        F.count_if(F.col("reason") == INVALID_REVENUE).alias("invalid_revenue"),
    )
    writer = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(sinks.batch_folder_writer(f"{out_dir}/hourly", HOURLY_SCHEMA, ["window_start"]))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/hourly")
    )
    run_until_caught_up(writer)


def read_reject_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = sinks.read_batches(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)
    latest = sinks.latest_per_key(rows, ["window_start"])
    return latest.select(
        "window_start", "rows", "invalid_id", "invalid_revenue",
        ((F.col("invalid_id") + F.col("invalid_revenue")) / F.col("rows")).alias("reject_share"),
    )
