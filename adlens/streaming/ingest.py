"""Continuous loading of landed JSON-array files.

Each micro-batch of deliveries is parsed once by the batch loader and appended
to two tables: every element, typed or set aside with its reason and text, and
every delivery with its file problem (if any). A later delivery of a path
replaces the earlier ones when the tables are read: only elements of each
path's latest delivery count, and a path whose latest delivery is invalid has
none. Appending and resolving at read time keeps every micro-batch idempotent,
so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources import feed
from adlens.streaming import sinks
from adlens.streaming.sources import FEED_FILES_SCHEMA, landing_stream, run_until_caught_up

DELIVERY_SCHEMA = "path string, kind string, landed_at timestamp, problem string"
ELEMENT_SCHEMA = (
    "data_source string, kind string, landed_at timestamp, record_no bigint, reason string, raw string, "
    "id string, app_id int, country_code string, advertiser_id int, impression_id string, revenue double, "
    "processing_time string"
)
DELIVERY = ["data_source", "landed_at", sinks.BATCH_COLUMN]


def _without_copies(batch: DataFrame) -> DataFrame:
    """Each delivery once; file texts are only shuffled if there are copies to drop."""
    key = ["path", "landed_at"]
    copies = batch.groupBy(*key).count().where("count > 1")
    return batch if copies.isEmpty() else batch.dropDuplicates(key)


def ingest_continuously(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None,
                        then: Callable[[SparkSession, int], None] | None = None) -> None:
    """Load every delivery landing in ``landing_dir`` into the tables under ``out_dir``.

    ``then`` is called with the session and the micro-batch's number once its
    deliveries are in the tables, and again if the micro-batch is replayed.
    """
    feed.allow_duplicate_json_keys(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        batch.persist()
        try:
            once = _without_copies(batch)
            elements = feed.parse_deliveries(once).withColumn("processing_time", feed.processing_time())
            sinks.batch_folder_writer(f"{out_dir}/elements")(elements, batch_id)
            # valid deliveries have at least one row there
            valid = _elements(own, out_dir).where(F.col(sinks.BATCH_COLUMN) == batch_id).select(
                F.col("data_source").alias("path"), "landed_at").distinct()
            known = valid.withColumn("problem", F.lit(None).cast("string"))
            rest = feed.classify_files(once.join(valid, ["path", "landed_at"], "left_anti"))
            problems = known.union(rest.select("path", "landed_at", "problem"))
            deliveries = once.select("path", "kind", "landed_at").join(problems, ["path", "landed_at"])
            sinks.batch_folder_writer(f"{out_dir}/deliveries")(
                deliveries.select("path", "kind", "landed_at", "problem"), batch_id)
        finally:
            batch.unpersist()
        if then is not None:
            then(own, batch_id)

    deliveries = landing_stream(spark, landing_dir, FEED_FILES_SCHEMA, max_files)
    run_until_caught_up(deliveries.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/deliveries"))


def _elements(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/elements", ELEMENT_SCHEMA)


def latest_valid(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """(data_source, landed_at, batch_id) of each path's latest delivery as of micro-batch ``upto``, if it is valid.

    Of copies of a delivery, the first to arrive counts.
    """
    deliveries = sinks.read_batches(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA, upto)
    last = F.max_by(F.struct("landed_at", sinks.BATCH_COLUMN, "problem"), F.struct("landed_at", -F.col(sinks.BATCH_COLUMN)))
    latest = deliveries.groupBy(F.col("path").alias("data_source")).agg(last.alias("last"))
    return latest.where("last.problem is null").select("data_source", "last.landed_at", f"last.{sinks.BATCH_COLUMN}")


def elements_of(spark: SparkSession, out_dir: str, deliveries: DataFrame) -> DataFrame:
    """All elements of ``deliveries`` (see ``latest_valid``)."""
    return _elements(spark, out_dir).join(deliveries, DELIVERY, "left_semi")


def impressions_of(elements: DataFrame) -> DataFrame:
    """The loaded impressions among judged elements."""
    ok = elements.where((F.col("kind") == feed.IMPRESSIONS) & F.col("record_no").isNotNull() & F.col("reason").isNull())
    return ok.select("data_source", "record_no", *feed.IMPRESSION_FIELDS, "processing_time")


def clicks_of(elements: DataFrame) -> DataFrame:
    """The loaded clicks among judged elements."""
    ok = elements.where((F.col("kind") == feed.CLICKS) & F.col("record_no").isNotNull() & F.col("reason").isNull())
    return ok.select("data_source", "record_no", *feed.CLICK_FIELDS, "processing_time")


def read_elements(spark: SparkSession, out_dir: str) -> DataFrame:
    """Elements of every path's latest valid delivery."""
    return elements_of(spark, out_dir, latest_valid(spark, out_dir))


def read_impressions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed impressions of every path's latest valid delivery."""
    return impressions_of(read_elements(spark, out_dir))


def read_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed clicks of every path's latest valid delivery."""
    return clicks_of(read_elements(spark, out_dir))


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected elements of every path's latest valid delivery."""
    return feed.rejects_of(read_elements(spark, out_dir))


def read_invalid_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every delivery that was not a JSON array."""
    deliveries = sinks.read_batches(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA).drop(sinks.BATCH_COLUMN)
    return deliveries.where(F.col("problem").isNotNull()).select(
        F.col("path").alias("data_source"), "kind", "landed_at", "problem")
