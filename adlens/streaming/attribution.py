"""Continuous click attribution with late data on both sides.

Impressions and clicks arrive in any order; a click may land days before its
impression. Two tables remember what matters for later rows: under which
segments and advertisers each id has occurred, and how many clicks it had in
each landing hour. From them every micro-batch works out what it adds:

* new impression rows add impressions to their segment and advertiser;
* an id seen in a new segment (or under a new advertiser) brings all its
  earlier clicks there;
* new clicks go to every segment and advertiser the id already occurs in.

The additions go to running totals per (level, hour, segment, advertiser), so
the result tables always equal the batch reports over what has landed, and
nothing is dropped for lateness. Impressions are remembered as they land, without
a shuffle. Most ids are never clicked, and a small bitmap keeps their rows out of
the lookup; the others are added up per id before any join, so a hot id is a few
rows however often it occurs. Each table gets one folder per
micro-batch, written once, so a restart counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.time import hour_start
from adlens.operators.attribution import perhaps_among as _perhaps_clicked
from adlens.operators.clean import clean_clicks, clean_impressions
from adlens.operators.recommend import DEFAULT_K, recommend_from_top, top_advertisers
from adlens.streaming import sinks
from adlens.streaming.sources import CLICK_LOG_SCHEMA, IMPRESSION_LOG_SCHEMA, landing_stream, run_until_caught_up, shuffles_removed

SEGMENT_LEVEL = "segment"
ADVERTISER_LEVEL = "advertiser"
HOURLY_LEVEL = "hourly"

PLACES_SCHEMA = "id string, app_id int, country_code string, advertiser_id int, impressions long"
CLICKS_SCHEMA = "id string, window_start long, clicks long, revenue double"
TOTALS_SCHEMA = (
    "level string, window_start long, app_id int, country_code string, advertiser_id int, "
    "impressions long, clicks long, revenue double"
)
KEYS = ["level", "window_start", "app_id", "country_code", "advertiser_id"]
RECOMMENDATIONS_SCHEMA = "app_id int, country_code string, recommended_advertiser_ids array<int>"


def _rows(impression_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Cleaned impressions and clicks as one stream; clicks have a revenue."""
    clicks = clean_clicks(click_log).select(
        F.col("impression_id").alias("id"), "revenue", F.unix_micros(hour_start("landed_at")).alias("window_start"))
    impressions = clean_impressions(impression_log).select("id", *SEGMENT, "advertiser_id")
    return impressions.unionByName(clicks, allowMissingColumns=True)


def _clicked_places(places: DataFrame, clicks: DataFrame) -> DataFrame:
    """Where ids with clicks have occurred, with the micro-batch that first saw them there."""
    seen = _perhaps_clicked(places, clicks).groupBy("id", *SEGMENT, "advertiser_id").agg(F.min(sinks.BATCH_COLUMN).alias("since"))
    return seen.join(clicks.select("id").distinct(), "id", "left_semi")


def _attributed(dims: Sequence[str], places: DataFrame, clicks: DataFrame, batch_id: int, hours: Sequence[str] = ()) -> DataFrame:
    """Clicks (per hour if ``hours`` names that column) that a micro-batch adds to each combination of ``dims``."""
    own = places.groupBy("id", *dims).agg(F.min("since").alias("since"))
    per_id = clicks.groupBy("id", *hours, (F.col(sinks.BATCH_COLUMN) == batch_id).alias("fresh")).agg(F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue"))
    # earlier clicks follow an id to its new places, new ones go to all its places
    return own.join(per_id, "id").where(F.col("fresh") | (F.col("since") == batch_id)).select(*dims, *hours, "clicks", "revenue")


def _additions(places: DataFrame, clicked: DataFrame, clicks: DataFrame, batch_id: int) -> DataFrame:
    """What a micro-batch adds to the totals of every level."""
    shown = places.where(F.col(sinks.BATCH_COLUMN) == batch_id)
    parts = [_attributed(SEGMENT, clicked, clicks, batch_id, ["window_start"]).withColumn("level", F.lit(HOURLY_LEVEL))]
    for level, dims in ((SEGMENT_LEVEL, [*SEGMENT]), (ADVERTISER_LEVEL, [*SEGMENT, "advertiser_id"])):
        parts += [part.withColumn("level", F.lit(level)) for part in (shown.select(*dims, "impressions"), _attributed(dims, clicked, clicks, batch_id))]
    added = places.sparkSession.createDataFrame([], TOTALS_SCHEMA)
    for part in parts:
        added = added.unionByName(part, allowMissingColumns=True)
    return added.groupBy(*KEYS).agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def _raised(totals: DataFrame, added: DataFrame, batch_id: int) -> DataFrame:
    """The new totals of the keys in ``added``; both tables meet in one shuffle."""
    latest = Window.partitionBy(*KEYS).orderBy(F.col(sinks.BATCH_COLUMN).desc())
    rows = totals.unionByName(added.withColumn(sinks.BATCH_COLUMN, F.lit(batch_id).cast("bigint")))
    sums = [(F.col(name) + F.lead(name, 1, 0).over(latest)).alias(name) for name in ("impressions", "clicks", "revenue")]
    raised = rows.select(*KEYS, *sums, sinks.BATCH_COLUMN)
    return raised.where(F.col(sinks.BATCH_COLUMN) == batch_id).drop(sinks.BATCH_COLUMN)


def _attribute(out_dir: str, k: int):
    """``foreachBatch`` writer: remember the batch's places and clicks, then update totals and recommendations."""
    write_reports = _totals_and_recommendations(out_dir, k)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own_places = batch.where("revenue is null").select("id", *SEGMENT, "advertiser_id", F.lit(1).cast("long").alias("impressions"))
        own_clicks = batch.where("revenue is not null").groupBy("id", "window_start").agg(
            F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue"))
        sinks.batch_folder_writer(f"{out_dir}/places")(own_places, batch_id)
        sinks.batch_folder_writer(f"{out_dir}/clicks")(own_clicks, batch_id)
        places, clicks = (sinks.read_batches(spark, f"{out_dir}/{name}", schema, upto=batch_id) for name, schema in (("places", PLACES_SCHEMA), ("clicks", CLICKS_SCHEMA)))
        # few ids are ever clicked, so what is known of them is looked up once
        clicked = _clicked_places(places, clicks).persist()
        try:
            totals = sinks.read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA, upto=batch_id - 1)
            write_reports(_raised(totals, _additions(places, clicked, clicks, batch_id), batch_id), batch_id)
        finally:
            clicked.unpersist()

    return write


def _totals_and_recommendations(out_dir: str, k: int):
    """``foreachBatch`` writer: running totals, then the lists of touched segments.

    The batch's changed totals land in ``totals``; the recommendation lists of
    every segment whose advertiser totals changed are recomputed from the
    committed totals and land in ``recommendations``, a table keyed by
    segment. Both writes skip a batch already committed, so a replayed batch
    writes nothing twice.
    """
    write_totals = sinks.batch_folder_writer(f"{out_dir}/totals", TOTALS_SCHEMA, KEYS)
    write_recs = sinks.batch_folder_writer(f"{out_dir}/recommendations", RECOMMENDATIONS_SCHEMA, list(SEGMENT))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_totals(batch, batch_id)
        rows = sinks.read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA, upto=batch_id)
        current = sinks.latest_per_key(rows.where(F.col("level") == ADVERTISER_LEVEL), KEYS)
        changed = rows.where((F.col(sinks.BATCH_COLUMN) == batch_id) & (F.col("level") == ADVERTISER_LEVEL))
        touched = changed.select(*SEGMENT).distinct()
        cond = [current[c].eqNullSafe(touched[c]) for c in SEGMENT]
        write_recs(_recommend(current.join(touched, cond, "left_semi"), k), batch_id)

    return write


def attribute_continuously(spark: SparkSession, impressions_dir: str, clicks_dir: str, out_dir: str,
                           max_files: int | None = None, k: int = DEFAULT_K) -> None:
    """Keep running totals per segment, advertiser and click hour in ``out_dir/totals``
    and the recommendation list of every segment in ``out_dir/recommendations``."""
    rows = _rows(
        landing_stream(spark, impressions_dir, IMPRESSION_LOG_SCHEMA, max_files),
        landing_stream(spark, clicks_dir, CLICK_LOG_SCHEMA, max_files),
    )
    with shuffles_removed(spark):
        run_until_caught_up(rows.writeStream.outputMode("append").foreachBatch(_attribute(out_dir, k)).option(
            "checkpointLocation", f"{out_dir}/_checkpoints/totals"))


def _recommend(advertiser_totals: DataFrame, k: int) -> DataFrame:
    revenue = F.when(F.col("clicks") > 0, F.col("revenue"))
    rates = advertiser_totals.select(*SEGMENT, "advertiser_id", "impressions", revenue.alias("revenue"),
                                     (revenue / F.col("impressions")).alias("rate"))
    return recommend_from_top(top_advertisers(rates, k))


def _totals(spark: SparkSession, out_dir: str, level: str) -> DataFrame:
    rows = sinks.read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA).where(F.col("level") == level)
    return sinks.latest_per_key(rows, KEYS)


def read_segment_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The app and country summary as of the last committed micro-batch."""
    t = _totals(spark, out_dir, SEGMENT_LEVEL)
    return t.select(*SEGMENT, "impressions", "clicks",
                    F.when(F.col("clicks") > 0, F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"))


def read_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The recommendation list of every segment as of the last committed batch."""
    rows = sinks.read_batches(spark, f"{out_dir}/recommendations", RECOMMENDATIONS_SCHEMA)
    return sinks.latest_per_key(rows, list(SEGMENT))


def read_hourly_click_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Attributed clicks and revenue per click hour and segment."""
    t = _totals(spark, out_dir, HOURLY_LEVEL).where(F.col("clicks") > 0)
    return t.select(F.timestamp_micros("window_start").alias("window_start"), *SEGMENT, "clicks", "revenue")
