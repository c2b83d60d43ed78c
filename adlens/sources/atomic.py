"""Folders written at most once, and never half.

Rows go to a fresh staging folder beside the target, which is then renamed
to the target in one step. The rename fails if the target exists, so a
retried write finds the first one in place and does nothing, and nothing is
ever overwritten or removed. A staging folder left by a crash is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adlens.session import remove_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _publish(spark: SparkSession, staging: str, path: str) -> bool:
    fs, target = _fs(spark, path)
    fs_pkg = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(fs_pkg, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = fs_pkg.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs_pkg.Path(staging), target, options)
    except Exception:
        if fs.exists(target):
            return False
        raise
    return True


def _staging(spark: SparkSession, path: str) -> str:
    _, target = _fs(spark, path)
    return f"{target.getParent().toString()}/.staging-{target.getName()}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet at ``path`` unless it is already there; True if written."""
    return write_tables_once(df.sparkSession, {"": df}, path)


def write_tables_once(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> bool:
    """Write several tables as subfolders of ``path`` in one step; True if written.

    A table named ``""`` is written at ``path`` itself.
    """
    if exists(spark, path):
        return False
    staging = _staging(spark, path)
    for name, df in tables.items():
        # random ids take half the space that they do in Spark's default format
        df.write.parquet(f"{staging}/{name}" if name else staging, compression="zstd")
    return _publish(spark, staging, path)


def write_series_once(spark: SparkSession, tables: dict[str, DataFrame], column: str, paths: Sequence[str]) -> None:
    """Write several tables, each in one pass, with the rows that have number n in ``column`` as subfolders of ``paths[n]``.

    The paths appear one after the other, each in one step. Raises
    ``FileExistsError`` if one is already there.
    """
    staging = _staging(spark, paths[0])
    for name, df in tables.items():
        df.write.partitionBy(column).parquet(f"{staging}/{name}", compression="zstd")
    fs, _ = _fs(spark, staging)
    for number, path in enumerate(paths):
        whole = f"{staging}/{number}"
        for name in tables:
            (_, own), (_, target) = _fs(spark, f"{staging}/{name}/{column}={number}"), _fs(spark, f"{whole}/{name}")
            fs.mkdirs(target.getParent() if fs.exists(own) else target)
            if fs.exists(own) and not fs.rename(own, target):
                raise OSError(f"cannot move {own} to {target}")
        if not _publish(spark, whole, path):
            raise FileExistsError(path)
    remove_folder(spark, staging)
