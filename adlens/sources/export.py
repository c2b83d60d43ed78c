"""JSON report files: one UTF-8 file holding one JSON array of objects.

Rows are encoded by ``to_json`` (always valid JSON, strings escaped, nulls
kept) and written one to a line by one task, which sorts on disk if need be and
never holds the whole array. The file is written to a staging folder beside the
target, then renamed over the target in one step, so readers see either the old
report or the new one. Results that many tasks should write belong in
``DataFrame.write.json`` (JSON Lines) instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUMMARY_NULL_COUNTRY = "-"
RECOMMENDATIONS_NULL_COUNTRY = "null"


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration()


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    jvm, conf = _hadoop(spark)
    fs_pkg = jvm.org.apache.hadoop.fs
    dst = fs_pkg.Path(target)
    rename = getattr(fs_pkg, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs_pkg.FileContext.getFileContext(dst.toUri(), conf).rename(fs_pkg.Path(source), dst, options)


def write_json_array(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write the rows of ``df`` as one JSON array file at ``path``, replacing it."""
    spark = df.sparkSession
    cols = list(columns or df.columns)
    encoded = df.select(F.lit(False).alias("end"), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("j"))
    lines = encoded.union(spark.createDataFrame([(True, "]")], "end boolean, j string"))
    lines = lines.repartition(1).sortWithinPartitions("end", "j").withColumn("n", F.monotonically_increasing_id())
    before = F.when(F.col("n") == 0, "[").when(~F.col("end"), ",").otherwise("")
    text = lines.select(F.concat(before, "j").alias("value"))

    jvm, conf = _hadoop(spark)
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target.getParent())
    staging = f"{target.getParent().toString()}/.{target.getName()}.staging-{uuid.uuid4().hex}"
    text.write.mode("errorifexists").text(staging)
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/part-*"))
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _replace_file(spark, parts[0].getPath().toString(), path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of a JSON array file written by :func:`write_json_array`."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def with_country_label(df: DataFrame, null_country: str) -> DataFrame:
    """country_code with null replaced by a label, as the report files show it."""
    return df.withColumn("country_code", F.coalesce(F.col("country_code"), F.lit(null_country)))


SUMMARY_SCHEMA = "app_id int, country_code string, impressions bigint, clicks bigint, revenue double"
RECOMMENDATIONS_SCHEMA = "app_id int, country_code string, recommended_advertiser_ids array<int>"


def write_summary(summary: DataFrame, path: str, null_country: str = SUMMARY_NULL_COUNTRY) -> None:
    """The app and country summary as a JSON array file; null country as a label."""
    cols = ["app_id", "country_code", "impressions", "clicks", "revenue"]
    write_json_array(with_country_label(summary.select(*cols), null_country), path)


def write_recommendations(recs: DataFrame, path: str, null_country: str = RECOMMENDATIONS_NULL_COUNTRY) -> None:
    """The recommendations as a JSON array file with nested id lists."""
    cols = ["app_id", "country_code", "recommended_advertiser_ids"]
    write_json_array(with_country_label(recs.select(*cols), null_country), path)
