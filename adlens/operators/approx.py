"""Approximate distinct counts and quantiles for very large inputs.

Exact distinct counts need every distinct value shuffled; Theta sketches
aggregate partially on the map side and merge bounded sketches per group
instead. A Theta sketch keeps every hash until it reaches its nominal size,
so small groups are counted exactly and only large ones are estimated.
Quantiles use KLL sketches, which merge, so an id's clicks are sketched once
and the sketch, not the clicks, is copied to each segment holding the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.time import utc_day

# log2 of the Theta sketches' nominal entries: exact below 16,384 distinct
# values, about 0.8% relative standard error above, which keeps estimates
# well inside a 5% error budget.
DISTINCT_LG_ENTRIES = 14

# KLL accuracy parameter; rank error is about 0.2% of n at this size.
QUANTILE_K = 2000


def _estimate(col: str) -> F.Column:
    sketch = F.theta_sketch_agg(F.col(col), DISTINCT_LG_ENTRIES)
    return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def approx_distinct_ids_per_segment(impressions: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct non-null ids per segment."""
    return impressions.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("rows"), _estimate("id").alias("approx_ids")
    )


def approx_distinct_advertisers_per_segment(impressions: DataFrame) -> DataFrame:
    """Estimated distinct non-null advertisers per segment."""
    return impressions.groupBy(*SEGMENT).agg(_estimate("advertiser_id").alias("approx_advertisers"))


def approx_daily_reach(impressions: DataFrame, judged_clicks: DataFrame) -> DataFrame:
    """Estimated distinct impression ids and clicked ids per UTC landing day.

    ``judged_clicks`` holds every click log row with its verdict, so a day
    whose clicks were all rejected still has a row (with 0 clicked ids).
    """
    imp = impressions.groupBy(utc_day("landed_at").alias("day")).agg(_estimate("id").alias("approx_impression_ids"))
    clicked = judged_clicks.select("landed_at", F.when(F.col("reason").isNull(), F.col("clean_id")).alias("clicked_id"))
    clk = clicked.groupBy(utc_day("landed_at").alias("day")).agg(_estimate("clicked_id").alias("approx_clicked_ids"))
    return imp.join(clk, "day", "full_outer").select(
        "day",
        F.coalesce("approx_impression_ids", F.lit(0.0)).alias("approx_impression_ids"),
        F.coalesce("approx_clicked_ids", F.lit(0.0)).alias("approx_clicked_ids"),
    )


def approx_revenue_quantiles(impressions: DataFrame, clicks: DataFrame,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated revenue quantiles of the clicks attributed to each segment.

    The multiset of a segment is the revenue of every accepted click on an id
    occurring in it, each click once per segment. ``clicks`` is exact. Ids
    found in one segment, nearly all of them, feed their clicks straight into
    that segment's sketch; an id found in several segments is sketched once
    and its sketch is merged into each of them, so no click is copied.
    """
    seg_ids = impressions.where(F.col("id").isNotNull()).select(*SEGMENT, "id").distinct()
    spread = seg_ids.groupBy("id").agg(F.count(F.lit(1)).alias("segments"), F.min(F.struct(*SEGMENT)).alias("seg"))
    single = spread.where(F.col("segments") == 1).select("id", "seg.app_id", "seg.country_code")
    multi = spread.where(F.col("segments") > 1).select("id")

    direct = clicks.join(single, clicks["impression_id"] == single["id"], "inner").groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("revenue", QUANTILE_K).alias("sketch"))
    shared_clicks = clicks.join(multi, clicks["impression_id"] == multi["id"], "left_semi")
    per_id = shared_clicks.groupBy("impression_id").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("revenue", QUANTILE_K).alias("sketch"))
    shared = seg_ids.join(per_id, seg_ids["id"] == per_id["impression_id"], "inner").select(*SEGMENT, "n", "sketch")

    merged = direct.unionByName(shared).groupBy(*SEGMENT).agg(
        F.sum("n").alias("clicks"), F.kll_merge_agg_double("sketch", QUANTILE_K).alias("sketch")
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    values = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(q) for q in quantiles]))
    return merged.select(*SEGMENT, "clicks", *[values[i].alias(n) for i, n in enumerate(names)])
