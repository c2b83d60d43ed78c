"""The landed tables, read from a folder of Parquet files.

``impression_log`` and ``click_log`` hold one row per element of a landed
file, every field as raw text plus lineage (``source_file``, ``record_no``,
``landed_at``). ``feed_files`` holds one row per delivery of a raw file.
Explicit column lists keep scans pruned to what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMPRESSION_LOG_COLUMNS = ("id", "app_id", "advertiser_id", "country_code", "source_file", "record_no", "landed_at")
CLICK_LOG_COLUMNS = ("impression_id", "revenue", "source_file", "record_no", "landed_at")
FEED_FILES_COLUMNS = ("path", "kind", "landed_at", "body")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def impression_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impression_log").select(*IMPRESSION_LOG_COLUMNS)


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_log").select(*CLICK_LOG_COLUMNS)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of raw files, each with its place in the table, which tells copies apart."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return read_table(spark, tables_dir, "feed_files").select(*FEED_FILES_COLUMNS, place.alias("delivery"))
