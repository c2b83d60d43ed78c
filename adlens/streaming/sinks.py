"""Exactly-once sinks and readers for streaming result tables.

A result table is a folder of per-micro-batch folders ``batch_id=<n>``, each
holding the rows that batch changed, plus periodic snapshots
``snapshot=<n>`` holding the latest row of every key as of batch n. A reader
takes the newest committed snapshot and the batch folders after it, so the
read cost stays bounded however long the stream runs. Folders are written
once and never removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.sources.atomic import write_once

BATCH_COLUMN = "batch_id"
SNAPSHOT_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _folders(spark: SparkSession, table_dir: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix>=<n>`` folders of a table; the rename that makes one appear commits it."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix + "="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def last_batch(spark: SparkSession, table_dir: str) -> int | None:
    """The newest micro-batch written to a table, if any."""
    batches = _folders(spark, table_dir, BATCH_COLUMN)
    return batches[-1] if batches else None


def read_batches(spark: SparkSession, table_dir: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of the newest snapshot and of the batches after it (up to ``upto``).

    Every row carries the batch id it was written by (a snapshot's rows carry
    the snapshot's batch id).
    """
    full = f"{schema}, {BATCH_COLUMN} bigint"
    snapshots = [n for n in _folders(spark, table_dir, "snapshot") if upto is None or n <= upto]
    start = snapshots[-1] if snapshots else -1
    batches = [n for n in _folders(spark, table_dir, BATCH_COLUMN) if n > start and (upto is None or n <= upto)]
    parts = []
    if snapshots:
        parts.append(spark.read.schema(full).parquet(f"{table_dir}/snapshot={start}"))
    if batches:
        paths = [f"{table_dir}/{BATCH_COLUMN}={n}" for n in batches]
        parts.append(spark.read.schema(full).option("basePath", table_dir).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the greatest batch id for every key (nulls are key values)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", BATCH_COLUMN)


def batch_folder_writer(table_dir: str, schema: str | None = None, keys: Sequence[str] | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    The folder ``batch_id=<n>`` is written once, by an atomic rename; a batch
    replayed after a restart finds it in place and is skipped, so no row is
    written twice and nothing is overwritten.
    With ``schema`` and ``keys`` given, every ``snapshot_every`` batches the
    latest row per key is also written as ``snapshot=<n>``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_once(batch, f"{table_dir}/{BATCH_COLUMN}={batch_id}")
        if keys is not None and schema is not None and batch_id > 0 and batch_id % snapshot_every == 0:
            latest = latest_per_key(read_batches(spark, table_dir, schema, upto=batch_id), keys)
            write_once(latest.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")),
                       f"{table_dir}/snapshot={batch_id}")

    return write


def multi_table_writer(writers: dict[str, Callable[[DataFrame], DataFrame]],
                       root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function deriving several tables from one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, derive in writers.items():
                batch_folder_writer(f"{root}/{name}")(derive(batch), batch_id)
        finally:
            batch.unpersist()

    return write
