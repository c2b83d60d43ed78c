"""Analyst queries over cleaned impressions and clicks.

Checks of the reports (id repetition, advertiser depth, single-segment
drill-downs), click histograms, lost revenue and landing-time measures that
size the waiting time of continuous jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.time import floor_div_micros, hour_start, utc_day
from adlens.operators.attribution import clicks_per_impression
from adlens.operators.clean import INVALID_IMPRESSION_ID, INVALID_REVENUE

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_SECOND = 1_000_000


def _segment_filter(app: int | None, country: str | None) -> Column:
    return F.col("app_id").eqNullSafe(F.lit(app).cast("int")) & F.col("country_code").eqNullSafe(
        F.lit(country).cast("string")
    )


def id_duplication(impressions: DataFrame) -> DataFrame:
    """Distinct non-null ids against rows, per segment."""
    return impressions.groupBy(*SEGMENT).agg(
        F.count_distinct("id").alias("distinct_ids"), F.count(F.lit(1)).alias("rows")
    )


def advertiser_coverage(impressions: DataFrame) -> DataFrame:
    """Distinct non-null advertisers against rows, per segment."""
    return impressions.groupBy(*SEGMENT).agg(
        F.count_distinct("advertiser_id").alias("distinct_advertisers"), F.count(F.lit(1)).alias("rows")
    )


def clicks_per_id_histogram(clicks: DataFrame) -> DataFrame:
    """How many ids got exactly n accepted clicks, and their revenue."""
    return clicks_per_impression(clicks).groupBy("clicks").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("revenue").alias("revenue")
    )


def impression_repeat_histogram(impressions: DataFrame) -> DataFrame:
    """How many non-null ids occur in exactly n impression rows."""
    per_id = impressions.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows_per_id"))
    return per_id.groupBy("rows_per_id").agg(F.count(F.lit(1)).alias("ids"))


def _known_ids(impressions: DataFrame) -> DataFrame:
    return impressions.where(F.col("id").isNotNull()).select("id").distinct()


def orphan_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicked ids matching no impression id exactly, with clicks and revenue."""
    per_id = clicks_per_impression(clicks)
    known = _known_ids(impressions)
    return per_id.join(known, per_id["impression_id"] == known["id"], "left_anti")


def top_clicked_ids(impressions: DataFrame, clicks: DataFrame, n: int = 100) -> DataFrame:
    """The n ids with most accepted clicks, and whether and where they occur.

    The top n come from a per-partition top-k and a merge; only those n ids
    (a bound fixed by ``n``) are then looked up among impressions.
    """
    order = [F.col("clicks").desc(), F.col("impression_id").asc()]
    top = clicks_per_impression(clicks).orderBy(*order).limit(n)
    top = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "impression_id", "clicks", "revenue")
    seen = (
        impressions.join(F.broadcast(top.select(F.col("impression_id").alias("id"))), "id", "left_semi")
        .select("id", *SEGMENT).distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("segments"))
    )
    joined = top.join(seen, top["impression_id"] == seen["id"], "left")
    return joined.select(
        "rank", "impression_id", "clicks", "revenue",
        seen["id"].isNotNull().alias("matched"),
        F.coalesce(seen["segments"], F.lit(0)).cast("bigint").alias("segments"),
    )


def first_impression_landing(impressions: DataFrame) -> DataFrame:
    """Least landed_at of each non-null impression id."""
    return impressions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("landed_at").alias("first_impression_at")
    )


def click_lag_distribution(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click rows per whole hour between an id's first impression and the click.

    Clicks are first counted per (id, landing time), so the clicks of a hot id
    that landed together reach the join as one row.
    """
    first = first_impression_landing(impressions)
    landed = clicks.groupBy("impression_id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    lag = floor_div_micros(F.unix_micros("landed_at") - F.unix_micros("first_impression_at"), _MICROS_PER_HOUR)
    matched = landed.join(first, landed["impression_id"] == first["id"], "inner")
    return matched.groupBy(lag.alias("lag_hours")).agg(F.sum("n").alias("clicks"))


def clicks_before_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks that landed before every row of their impression id."""
    first = first_impression_landing(impressions)
    matched = clicks.join(first, clicks["impression_id"] == first["id"], "inner")
    early = floor_div_micros(F.unix_micros("first_impression_at") - F.unix_micros("landed_at"), _MICROS_PER_SECOND)
    return matched.where(F.col("landed_at") < F.col("first_impression_at")).select(
        "impression_id", "source_file", "record_no", "landed_at", "first_impression_at",
        early.alias("early_seconds"),
    )


def daily_landing_volumes(impression_log: DataFrame, judged_clicks: DataFrame) -> DataFrame:
    """Rows, files and accepted rows per UTC landing day and feed kind."""
    imps = impression_log.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("accepted"),
    ).withColumn("kind", F.lit("impressions"))
    clicks = judged_clicks.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    ).withColumn("kind", F.lit("clicks"))
    return imps.unionByName(clicks).select("day", "kind", "rows", "files", "accepted")


def segment_detail(impressions: DataFrame, clicks: DataFrame, app: int | None = 17,
                   country: str | None = "US") -> DataFrame:
    """One segment's impression rows beside every click on their id (fans out by design)."""
    rows = impressions.where(_segment_filter(app, country))
    c = clicks.select("impression_id", "revenue")
    return rows.join(c, rows["id"] == c["impression_id"], "left").select(
        "id", "app_id", "country_code", "advertiser_id", "source_file", "record_no", "impression_id", "revenue"
    )


def segment_clicks(impressions: DataFrame, clicks: DataFrame, app: int | None = 17,
                   country: str | None = "US") -> DataFrame:
    """Accepted clicks on any impression id of one segment, each click once."""
    ids = impressions.where(_segment_filter(app, country) & F.col("id").isNotNull()).select("id")
    return clicks.join(ids, clicks["impression_id"] == ids["id"], "left_semi")


def hourly_click_revenue(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Attributed clicks and revenue per UTC click hour and segment.

    A click counts once in every segment where its id occurs. Clicks are
    first reduced to one row per (id, hour), so a hot id's clicks reach the
    join as a few rows per hour rather than one row per click.
    """
    per_hour = clicks.groupBy("impression_id", hour_start("landed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )
    seg_ids = impressions.where(F.col("id").isNotNull()).select(*SEGMENT, "id").distinct()
    joined = seg_ids.join(per_hour, seg_ids["id"] == per_hour["impression_id"], "inner")
    return joined.groupBy("window_start", *SEGMENT).agg(
        F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue")
    )


def hourly_reject_rates(judged_clicks: DataFrame) -> DataFrame:
    """Rows, rejects by reason and reject share per UTC landing hour."""
    hourly = judged_clicks.groupBy(hour_start("landed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == INVALID_IMPRESSION_ID).alias("invalid_id"),
        F.count_if(F.col("reason") == INVALID_REVENUE).alias("invalid_revenue"),
    )
    return hourly.withColumn("reject_share", (F.col("invalid_id") + F.col("invalid_revenue")) / F.col("rows"))


def conflict_detection_times(impressions: DataFrame) -> DataFrame:
    """Per conflicting id: its segment count and when a second segment first landed."""
    firsts = impressions.where(F.col("id").isNotNull()).groupBy("id", *SEGMENT).agg(
        F.min("landed_at").alias("first_seen")
    )
    w = Window.partitionBy("id").orderBy("first_seen")
    ranked = firsts.select("id", "first_seen", F.row_number().over(w).alias("n"),
                           F.count(F.lit(1)).over(Window.partitionBy("id")).alias("segments"))
    return ranked.where((F.col("n") == 2) & (F.col("segments") > 1)).select(
        "id", "segments", F.col("first_seen").alias("detected_at")
    )
