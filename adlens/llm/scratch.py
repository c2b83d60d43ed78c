"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import work_dir


def save(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new shared folder; return the table read back, and its folder."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder in any store that Spark writes to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``save`` returned, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; otherwise as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


def large_side(df: DataFrame) -> DataFrame:
    """``df`` marked for a shuffled join.

    Spark guesses a table's size from its compressed files and does not count
    the rows that ``explode`` adds, so it may broadcast, through the driver, a
    side many times larger than its limit.
    """
    return df.hint("merge")
