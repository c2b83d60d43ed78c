"""Advertisers that a segment does not have yet, and how good past recommendations were."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.operators.attribution import attribute_clicks, marked
from adlens.operators.quality import segment_conflicts
from adlens.operators.recommend import DEFAULT_K, advertiser_rates, recommendations_as_of
from adlens.session import materialize

WEEK_MICROS = 7 * 24 * 3_600_000_000


def without_conflicts(impressions: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Impressions whose id is in one segment only, or null; ``conflicts`` may come from a larger log.

    Few ids are in several, so only rows that a bitmap of those cannot clear are shuffled.
    """
    ids = (segment_conflicts(impressions) if conflicts is None else conflicts).select("id")
    rows = marked(impressions, ids)
    suspects, ids = rows.where("perhaps"), ids.withColumnRenamed("id", "_id")
    sound = suspects.join(ids, suspects["id"] == ids["_id"], "left_anti")
    return rows.where("not perhaps").union(sound).drop("perhaps")


def new_advertiser_opportunities(impressions: DataFrame, clicks: DataFrame, k: int = DEFAULT_K,
                                 prior_impressions: float = 100.0) -> DataFrame:
    """For each segment the ``k`` best-paying advertisers of its country that never ran there.

    An advertiser's score is its revenue per impression in the country, shrunk
    toward the country's average as if it had ``prior_impressions`` more. Each
    country is ranked once. Of the first n + k advertisers at least k are new
    to a segment that has n, so a segment looks no further, and the join grows
    with what is there instead of pairing all segments with all advertisers.
    """
    dims = ["country_code", "advertiser_id"]
    facts = attribute_clicks(without_conflicts(impressions), clicks, dims).groupBy(*dims).agg(
        F.sum("impressions").alias("impressions"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    country = facts.groupBy(F.col("country_code").alias("_country")).agg(
        (F.sum("revenue") / F.sum("impressions")).alias("average"))
    prior = F.lit(float(prior_impressions))
    score = (F.col("revenue") + prior * F.col("average")) / (F.col("impressions") + prior)
    scored = facts.join(country, facts["country_code"].eqNullSafe(country["_country"])).where("advertiser_id is not null")
    place = F.row_number().over(Window.partitionBy("country_code").orderBy(F.col("score").desc(), "advertiser_id"))
    ranked = scored.select(*dims, score.alias("score")).withColumn("place", place)

    present = impressions.select(*SEGMENT, "advertiser_id").distinct()
    depth = present.groupBy(*SEGMENT).agg(F.count("advertiser_id").alias("n"))
    places = depth.select(*SEGMENT, F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    s, r, p = places.alias("s"), ranked.alias("r"), present.alias("p")
    looked_at = s.join(r, F.col("s.country_code").eqNullSafe(F.col("r.country_code")) & (F.col("s.place") == F.col("r.place"))).select(
        "s.app_id", "s.country_code", "s.place", "r.advertiser_id", "r.score").alias("l")
    same = [F.col(f"l.{name}").eqNullSafe(F.col(f"p.{name}")) for name in (*SEGMENT, "advertiser_id")]
    rank = F.row_number().over(Window.partitionBy(*SEGMENT).orderBy("place"))
    new = looked_at.join(p, same, "left_anti").withColumn("rank", rank)
    return new.where(F.col("rank") <= k).select(*SEGMENT, "rank", "advertiser_id", "score")


def backtest_recommendations(impressions: DataFrame, clicks: DataFrame, cutoffs: Sequence[int],
                             k: int = DEFAULT_K) -> DataFrame:
    """How recommended advertisers did in the week after each cutoff, beside the others in the same segments.

    Cutoffs are epoch microseconds. The lists are those that stood at the
    cutoff; the rates are of rows landed in the seven days from it. Only
    segments where both kinds of advertisers ran in that week count.
    """
    lists = recommendations_as_of(impressions, clicks, cutoffs, k)
    weeks = F.array(*[F.timestamp_micros(F.lit(int(cutoff))) for cutoff in cutoffs]).cast("array<timestamp>")
    age = lambda cutoff: F.unix_micros("landed_at") - F.unix_micros(cutoff)
    in_week = F.explode(F.filter(weeks, lambda cutoff: (age(cutoff) >= 0) & (age(cutoff) < WEEK_MICROS))).alias("as_of")
    conflicts = materialize(segment_conflicts(impressions), "conflicts")
    sound = without_conflicts(impressions, conflicts)
    rates = advertiser_rates(sound.select("*", in_week), clicks.select("*", in_week), ["as_of"]).alias("r")

    l = lists.alias("l")
    same = [F.col("r.as_of") == F.col("l.as_of"), *[F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in SEGMENT]]
    listed = F.coalesce(F.array_contains("l.recommended_advertiser_ids", F.col("r.advertiser_id")), F.lit(False))
    judged = rates.join(l, same, "left").select("r.as_of", *[f"r.{c}" for c in SEGMENT], "r.impressions", "r.revenue", listed.alias("recommended"))
    per_kind = judged.groupBy("as_of", *SEGMENT, "recommended").agg(
        F.count(F.lit(1)).alias("combinations"), F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    kinds = F.count(F.lit(1)).over(Window.partitionBy("as_of", *SEGMENT))
    both = per_kind.withColumn("kinds", kinds).where("kinds = 2")
    return both.groupBy("as_of", "recommended").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("combinations").alias("combinations"),
        F.sum("impressions").alias("impressions"), F.sum("revenue").alias("revenue"),
    ).withColumn("rate", F.col("revenue") / F.col("impressions"))
