"""Report 1: impressions, clicks and revenue per app and country, and views of it.

A segment is one (app_id, country_code) pair; null is a group value. An id's
clicks count once in every segment where the id occurs, however many rows it
has there. Because an id can sit under two advertisers, the summary is never
derived by summing advertiser-level figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.exact import exact_sum
from adlens.operators.attribution import attribute_clicks, clicks_per_impression, last_row_attribution


def _totals(facts: DataFrame, keys: Sequence[str], zero_fill: bool = True) -> DataFrame:
    clicks = F.sum("clicks")
    revenue = exact_sum("revenue")
    if zero_fill:
        clicks, revenue = F.coalesce(clicks, F.lit(0)), F.coalesce(revenue, F.lit(0.0))
    return facts.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        clicks.cast("bigint").alias("clicks"),
        revenue.cast("double").alias("revenue"),
    )


def segment_summary(impressions: DataFrame, clicks: DataFrame, scope: Sequence[str] = (),
                    zero_fill: bool = True) -> DataFrame:
    """Impressions, attributed clicks and revenue per segment.

    With ``zero_fill=False`` an unclicked segment keeps null clicks and revenue.
    """
    facts = attribute_clicks(impressions, clicks, SEGMENT, scope)
    return _totals(facts, [*scope, *SEGMENT], zero_fill)


def summary_by_last_row(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """The summary where each id counts only in the segment of its last row."""
    units = last_row_attribution(impressions)
    per_id = clicks_per_impression(clicks)
    facts = units.join(per_id, units["id"] == per_id["impression_id"], "left")
    return _totals(facts, SEGMENT)


def segments_by_revenue(summary_unfilled: DataFrame, limit: int = 1000) -> DataFrame:
    """The first ``limit`` segments by revenue, numbered by ``position``.

    Order: revenue descending with nulls last, then app_id and country_code
    ascending, nulls last. ``orderBy().limit()`` plans as a per-partition
    top-k followed by a merge, so only ``limit`` rows ever meet in one task.
    """
    order = [F.col("revenue").desc_nulls_last(), F.col("app_id").asc_nulls_last(),
             F.col("country_code").asc_nulls_last()]
    top = summary_unfilled.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        *SEGMENT, "impressions", "clicks", "revenue",
    )


def segment_rates(summary: DataFrame) -> DataFrame:
    """Click-through rate and revenue per impression and per click."""
    return summary.select(
        *SEGMENT, "impressions", "clicks", "revenue",
        (F.col("clicks") / F.col("impressions")).alias("ctr"),
        (F.col("revenue") / F.col("impressions")).alias("revenue_per_impression"),
        F.when(F.col("clicks") != 0, F.col("revenue") / F.col("clicks")).alias("revenue_per_click"),
    )


def summary_rollup(summary: DataFrame) -> DataFrame:
    """Summary rows plus totals per app, per country and overall.

    ``level`` tells a rolled-up column from a null group value.
    """
    level = (
        F.when(F.grouping_id() == 0, F.lit("segment"))
        .when(F.grouping_id() == 1, F.lit("app"))
        .when(F.grouping_id() == 2, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return summary.cube(*SEGMENT).agg(
        level.alias("level"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("revenue").alias("revenue"),
    ).select("level", *SEGMENT, "impressions", "clicks", "revenue")


def unclicked_segments(summary: DataFrame, impressions: DataFrame) -> DataFrame:
    """Segments with impressions but no attributed click, with advertiser counts."""
    advertisers = impressions.groupBy(*SEGMENT).agg(F.count_distinct("advertiser_id").alias("advertisers"))
    unclicked = summary.where(F.col("clicks") == 0)
    cond = [unclicked[c].eqNullSafe(advertisers[c]) for c in SEGMENT]
    return unclicked.join(advertisers, cond, "left").select(
        *[unclicked[c] for c in SEGMENT], unclicked["impressions"], advertisers["advertisers"]
    )


def top_apps_per_country(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k apps with most revenue in each country (null country a group)."""
    w = Window.partitionBy("country_code").orderBy(F.col("revenue").desc(), F.col("app_id").asc_nulls_last())
    ranked = summary.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "country_code", "rank", "app_id", "impressions", "clicks", "revenue"
    )


def reconcile_totals(impression_log: DataFrame, impressions: DataFrame, clicks: DataFrame,
                     summary: DataFrame) -> DataFrame:
    """One row of totals showing that the summary accounts for every input row.

    Each part is a global aggregate; the parts are stacked and summed, so the
    totals come from one small final aggregation rather than a join. Clicks
    are reduced to one row per id before they are matched to impressions.
    """
    known_ids = impressions.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    per_id = clicks_per_impression(clicks)
    matched = per_id.join(known_ids, per_id["impression_id"] == known_ids["_id"], "left").select(
        "clicks", "revenue", known_ids["_id"].isNotNull().alias("matched")
    )
    parts = [
        impression_log.agg(F.count(F.lit(1)).alias("impression_rows")),
        summary.agg(
            F.sum("impressions").alias("summary_impressions"),
            F.sum("clicks").alias("summary_clicks"),
            F.sum("revenue").alias("summary_revenue"),
        ),
        matched.agg(
            F.sum("clicks").alias("accepted_clicks"),
            F.sum(F.when(F.col("matched"), F.col("clicks"))).alias("matched_clicks"),
            F.sum(F.when(~F.col("matched"), F.col("clicks"))).alias("orphan_clicks"),
            F.sum("revenue").alias("accepted_revenue"),
            F.sum(F.when(F.col("matched"), F.col("revenue"))).alias("matched_revenue"),
            F.sum(F.when(~F.col("matched"), F.col("revenue"))).alias("orphan_revenue"),
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    counts = ["impression_rows", "summary_impressions", "accepted_clicks", "matched_clicks",
              "orphan_clicks", "summary_clicks"]
    sums = ["accepted_revenue", "matched_revenue", "orphan_revenue", "summary_revenue"]
    return stacked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in sums],
    )
