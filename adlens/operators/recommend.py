"""Report 2: advertisers paying most per impression in each app and country.

An advertiser's rate in a segment is the revenue of the distinct ids it bought
there divided by its impression rows. Unclicked impressions count in the
divisor; with no clicked id the rate is null, so such advertisers rank after
every clicked one. An id under two advertisers gives its full revenue to
each, which is why rates are never summed into segment totals.

Ranking keeps ties deterministic: equal rates go to the lower advertiser id,
and the null advertiser takes a rank but never appears in a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.exact import exact_sum
from adlens.operators.attribution import attribute_clicks, clicks_per_impression, impressions_per_id, of_clicked_ids

DEFAULT_K = 5


def advertiser_rates(impressions: DataFrame, clicks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Impressions, revenue and revenue per impression per segment and advertiser."""
    dims = [*SEGMENT, "advertiser_id"]
    shown = impressions.groupBy(*scope, *dims).agg(F.count(F.lit(1)).alias("impressions"))
    return _rates(shown, attribute_clicks(of_clicked_ids(impressions, clicks), clicks, dims, scope), [*scope, *dims])


def _rates(shown: DataFrame, clicked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rates from impressions, counted without their ids, and the revenue of each clicked id."""
    facts = shown.select(*keys, "impressions").unionByName(clicked.select(*keys, "revenue"), allowMissingColumns=True)
    return facts.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"), exact_sum("revenue").alias("revenue")
    ).withColumn("rate", F.col("revenue") / F.col("impressions"))


def _rank_window(scope: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*scope, *SEGMENT).orderBy(
        F.col("rate").desc_nulls_last(), F.col("advertiser_id").asc_nulls_last()
    )


def rank_advertisers(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Every advertiser row with its rank within the segment, 1 = best."""
    return rates.withColumn("rank", F.row_number().over(_rank_window(scope)))


def top_advertisers(rates: DataFrame, k: int = DEFAULT_K, scope: Sequence[str] = ()) -> DataFrame:
    """The first k ranked advertiser rows of every segment.

    Filtering directly on ``row_number`` lets the optimizer insert a
    per-partition group limit before the shuffle, so a segment with very many
    advertisers sends at most k rows per partition to its window task.
    """
    ranked = rank_advertisers(rates, scope)
    return ranked.where(F.col("rank") <= k).select(
        *scope, *SEGMENT, "rank", "advertiser_id", "impressions", "revenue", "rate"
    )


def recommend_from_top(top: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One list per segment of advertiser ids in rank order, without the null one."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "advertiser_id")))
    ids = F.array_compact(F.transform(ordered, lambda s: s["advertiser_id"]))
    return top.groupBy(*scope, *SEGMENT).agg(ids.alias("recommended_advertiser_ids"))


def recommend_advertisers(impressions: DataFrame, clicks: DataFrame, k: int = DEFAULT_K,
                          scope: Sequence[str] = ()) -> DataFrame:
    """Recommended advertiser ids per segment, best first (at most k)."""
    rates = advertiser_rates(impressions, clicks, scope)
    return recommend_from_top(top_advertisers(rates, k, scope), scope)


def smoothed_advertiser_rates(rates: DataFrame, prior_impressions: float = 100.0) -> DataFrame:
    """Rates shrunk toward the segment's average rate, then ranked.

    smoothed_rate = (revenue + m * segment_rate) / (impressions + m), with m
    ``prior_impressions`` and segment_rate the segment's revenue per
    impression over its advertisers. An advertiser with few impressions stays
    near the segment average; one with many keeps its own rate.
    """
    seg = Window.partitionBy(*SEGMENT)
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    segment_rate = F.sum(revenue).over(seg) / F.sum("impressions").over(seg)
    m = F.lit(float(prior_impressions))
    smoothed = rates.select(
        *SEGMENT, "advertiser_id", "impressions", "revenue", "rate",
        ((revenue + m * segment_rate) / (F.col("impressions") + m)).alias("smoothed_rate"),
    )
    w = Window.partitionBy(*SEGMENT).orderBy(F.col("smoothed_rate").desc_nulls_last(),
                                             F.col("advertiser_id").asc_nulls_last())
    return smoothed.withColumn("rank", F.row_number().over(w))


def advertiser_totals(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks, revenue and segment count per advertiser.

    Clicks count once per advertiser for every distinct id it bought.
    """
    per_id = impressions_per_id(impressions, ["advertiser_id"])
    per_click_id = clicks_per_impression(clicks)
    facts = per_id.join(per_click_id, per_id["id"] == per_click_id["impression_id"], "left")
    money = facts.groupBy("advertiser_id").agg(
        F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    reach = (
        impressions.select("advertiser_id", *SEGMENT).distinct()
        .groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("segments"))
        .withColumnRenamed("advertiser_id", "_adv")
    )
    return money.join(reach, money["advertiser_id"].eqNullSafe(reach["_adv"]), "left").select(
        "advertiser_id", "impressions", "clicks", "revenue", "segments"
    )


def multi_advertiser_ids(impressions: DataFrame) -> DataFrame:
    """Ids seen under more than one advertiser (null counts as one)."""
    per_pair = impressions.where(F.col("id").isNotNull()).groupBy("id", "advertiser_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_pair.groupBy("id").agg(
        F.count(F.lit(1)).alias("advertisers"), F.sum("n").alias("rows")
    ).where(F.col("advertisers") > 1)


def _first_cutoff(cutoffs: Sequence[int]) -> F.Column:
    """Index of the first cutoff later than ``landed_at`` (len(cutoffs) if none)."""
    t = F.unix_micros("landed_at")
    expr = F.lit(len(cutoffs))
    for i in reversed(range(len(cutoffs))):
        expr = F.when(t < F.lit(int(cutoffs[i])), F.lit(i)).otherwise(expr)
    return expr


def _spread(df: DataFrame, cutoffs: Sequence[int], column: str = "as_of") -> DataFrame:
    """One copy of each row per cutoff at or after its first cutoff index ``first``."""
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.timestamp_micros(F.lit(int(c))).alias("c"))
                    for i, c in enumerate(cutoffs)])
    later = F.filter(arr, lambda x: x["i"] >= F.col("first"))
    exploded = df.select("*", F.explode(later).alias("_cutoff"))
    return exploded.withColumn(column, F.col("_cutoff.c")).drop("first", "_cutoff")


def recommendations_as_of(impressions: DataFrame, clicks: DataFrame, cutoffs: Sequence[int],
                          k: int = DEFAULT_K) -> DataFrame:
    """The recommendations as computed over rows landed before each cutoff.

    Cutoffs are epoch microseconds (UTC instants). All cutoffs run in one
    job: rows are first aggregated by the first cutoff they fall under, and
    only then copied to every later cutoff. Impressions are counted per
    advertiser and segment; ids are kept for those with clicks only.
    """
    scope = ["as_of"]
    dims = [*SEGMENT, "advertiser_id"]
    if not cutoffs:
        return impressions.sparkSession.createDataFrame(
            [], "as_of timestamp, app_id int, country_code string, recommended_advertiser_ids array<int>")
    # Rows landed after the last cutoff count nowhere; a constant bound reaches the scan.
    before_last = F.col("landed_at") < F.timestamp_micros(F.lit(int(max(cutoffs))))
    impressions, clicks = impressions.where(before_last), clicks.where(before_last)
    first = _first_cutoff(cutoffs)
    shown = impressions.groupBy(*dims, first.alias("first")).agg(F.count(F.lit(1)).alias("impressions"))
    places = of_clicked_ids(impressions, clicks).groupBy(*dims, "id").agg(F.min(first).alias("first"))
    clk = clicks.groupBy("impression_id", first.alias("first")).agg(
        F.count(F.lit(1)).alias("clicks"), exact_sum("revenue").alias("revenue"))
    per_click_id = _spread(clk, cutoffs).groupBy(*scope, "impression_id").agg(
        F.sum("clicks").alias("clicks"), exact_sum("revenue").alias("revenue"))
    clicked = _spread(places, cutoffs).join(per_click_id.withColumnRenamed("impression_id", "id"), [*scope, "id"])
    rates = _rates(_spread(shown, cutoffs), clicked, [*scope, *dims])
    recs = recommend_from_top(top_advertisers(rates, k, scope), scope)
    return recs.select("as_of", *SEGMENT, "recommended_advertiser_ids")
