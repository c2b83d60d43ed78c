"""Click propensity per app, country and advertiser, for sparse segments.

Most (app, country, advertiser) combinations have few impressions, so their
raw click rate is noise. The model shrinks each level toward the level above:

    p_global  = clicked / impressions over everything
    p_app     = (clicked_app + m * p_global) / (impressions_app + m)
    p_segment = (clicked_seg + m * p_app)    / (impressions_seg + m)
    p_triple  = (clicked     + m * p_segment) / (impressions   + m)

and the same for revenue per impression. An impression counts as clicked
when its id has at least one accepted click. The prior strength m is learned:
the latest-landed fifth of the impressions is held out, each candidate m is
fitted on the rest and scored by held-out log loss, and the best m is refitted
on everything. Fitting is a handful of aggregations over per-combination
statistics, so it scales with the number of combinations, not of rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.operators.attribution import clicks_per_impression, of_clicked_ids
from adlens.session import materialize

TRIPLE = [*SEGMENT, "advertiser_id"]
PRIOR_GRID = (1.0, 10.0, 100.0, 1000.0)
HOLDOUT_FRACTION = 0.2
_EPS = 1e-9


def holdout_cutoff(impressions: DataFrame) -> int | None:
    """Epoch microseconds before which impressions are used for training."""
    cut = impressions.select(F.unix_micros("landed_at").alias("t")).approxQuantile("t", [1 - HOLDOUT_FRACTION], 0.001)
    return int(cut[0]) if cut else None


def labelled_impressions(impressions: DataFrame, clicks: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Impressions (n), and per clicked id clicked rows (k) and revenue, per combination and held-out flag.

    Impressions are counted without their ids, in rows of their own. Rows landed at or after ``cutoff`` are held out. Revenue counts each
    clicked id once per combination, as the advertiser rates do.
    """
    per_id = clicks_per_impression(clicks)
    held = F.lit(False) if cutoff is None else F.unix_micros("landed_at") >= F.lit(cutoff)
    shown = impressions.groupBy(*TRIPLE, held.alias("held_out")).agg(F.count(F.lit(1)).alias("n"))
    clicked = of_clicked_ids(impressions, clicks).groupBy(*TRIPLE, "id", held.alias("held_out")).agg(F.count(F.lit(1)).alias("k"))
    joined = clicked.join(per_id, clicked["id"] == per_id["impression_id"])
    nothing = F.lit(0).cast("bigint")
    return shown.select(*TRIPLE, F.lit(None).cast("string").alias("id"), "held_out", "n", nothing.alias("k"), F.lit(0.0).alias("revenue")).union(
        joined.select(*TRIPLE, "id", "held_out", nothing.alias("n"), "k", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def triple_stats(labelled: DataFrame, parts: Mapping[str, Column] | None = None) -> DataFrame:
    """Impressions, clicked impressions and revenue per combination.

    ``parts`` names conditions on the labelled rows; the figures of each part
    then stand beside each other, with its name before theirs.
    """
    parts = parts or {"": F.lit(True)}
    per_id = labelled.where("id is not null").groupBy(*TRIPLE, "id").agg(
        *[F.sum(F.when(part, F.col("k"))).alias(f"{name}k") for name, part in parts.items()],
        *[F.max(F.when(part, F.col("revenue"))).alias(f"{name}r") for name, part in parts.items()])
    shown = labelled.select(*TRIPLE, *[F.when(part, F.col("n")).alias(f"{name}n") for name, part in parts.items()])
    total = lambda name, nothing: F.coalesce(F.sum(name), F.lit(nothing))
    figures = [column for name in parts for column in (
        total(f"{name}n", 0).alias(f"{name}impressions"), total(f"{name}k", 0).alias(f"{name}clicked"), total(f"{name}r", 0.0).alias(f"{name}revenue"))]
    return shown.unionByName(per_id.drop("id"), allowMissingColumns=True).groupBy(*TRIPLE).agg(*figures)


def _with_level_sums(stats: DataFrame, parts: Sequence[str] = ("",)) -> DataFrame:
    """Stats with the app and segment totals of each part beside each combination."""
    names = {f"{part}{short}": f"{part}{name}" for part in parts for short, name in (("n", "impressions"), ("k", "clicked"), ("r", "revenue"))}
    # aggregated and joined back, so that a busy app is not one task
    segments = stats.groupBy(*[F.col(c).alias(f"{c}_seg") for c in SEGMENT]).agg(*[F.sum(name).alias(f"{short}_seg") for short, name in names.items()])
    apps = segments.groupBy(F.col("app_id_seg").alias("app_id_app")).agg(*[F.sum(f"{short}_seg").alias(f"{short}_app") for short in names])
    above = segments.join(apps, F.col("app_id_seg").eqNullSafe(F.col("app_id_app")))
    return stats.join(above, [F.col(c).eqNullSafe(F.col(f"{c}_seg")) for c in SEGMENT])


def _overall(stats: DataFrame, part: str = "") -> tuple[float, float]:
    """Click probability and revenue per impression over everything."""
    totals = stats.agg(F.sum(f"{part}impressions").alias("n"), F.sum(f"{part}clicked").alias("k"), F.sum(f"{part}revenue").alias("r")).first()
    return ((totals["k"] or 0) / totals["n"], (totals["r"] or 0.0) / totals["n"]) if totals["n"] else (0.0, 0.0)


def _shrunk(prior: float, p_global: float, v_global: float, part: str = "") -> tuple[Column, Column]:
    """Click probability and revenue per impression of a combination for one prior."""
    m = F.lit(float(prior))

    def shrink(count, total, parent):
        return (count + m * parent) / (total + m)

    of = lambda name: F.col(f"{part}{name}")
    p_app = shrink(of("k_app"), of("n_app"), F.lit(p_global))
    v_app = shrink(of("r_app"), of("n_app"), F.lit(v_global))
    p_seg = shrink(of("k_seg"), of("n_seg"), p_app)
    v_seg = shrink(of("r_seg"), of("n_seg"), v_app)
    return shrink(of("clicked"), of("impressions"), p_seg), shrink(of("revenue"), of("impressions"), v_seg)


def fit(stats: DataFrame, prior: float) -> DataFrame:
    """Shrunk click probability and revenue per impression for every combination."""
    return _fitted(_with_level_sums(stats), prior)


def _fitted(sums: DataFrame, prior: float) -> DataFrame:
    p, v = _shrunk(prior, *_overall(sums))
    return sums.select(
        *TRIPLE, "impressions", "clicked", "revenue",
        p.alias("click_probability"), v.alias("expected_revenue"), F.lit(float(prior)).alias("prior_strength"),
    )


def _clamped_loss(p: Column, clicked: Column, impressions: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_EPS)), F.lit(1 - _EPS))
    return -(clicked * F.log(p) + (impressions - clicked) * F.log(1 - p))


def log_loss(model: DataFrame, held_out: DataFrame, fallback: float) -> float:
    """Mean log loss of the model's probabilities on held-out combinations."""
    cond = [held_out[c].eqNullSafe(model[c]) for c in TRIPLE]
    p = F.coalesce(model["click_probability"], F.lit(fallback))
    scored = held_out.join(model, cond, "left").select(
        _clamped_loss(p, held_out["clicked"], held_out["impressions"]).alias("loss"),
        held_out["impressions"].alias("n"),
    )
    row = scored.agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).first()
    return (row["loss"] or 0.0) / row["n"] if row["n"] else math.nan


def grid_log_loss(train: DataFrame, held_out: DataFrame, grid: Sequence[float]) -> dict[float, float]:
    """Held-out log loss of every candidate prior, in one join and one aggregation.

    Held-out combinations unseen in training are scored with the training
    click rate.
    """
    figures = lambda stats, part: stats.select(*TRIPLE, *[F.col(name).alias(f"{part}{name}") for name in ("impressions", "clicked", "revenue")])
    known = _with_level_sums(figures(train, "train_"), ["train_"])
    held = figures(held_out, "held_")
    joined = held.join(known, [held[c].eqNullSafe(known[c]) for c in TRIPLE], "left").drop(*[known[c] for c in TRIPLE])
    return _grid_losses(joined, _overall(known, "train_"), grid)


def _grid_losses(sums: DataFrame, overall: tuple[float, float], grid: Sequence[float]) -> dict[float, float]:
    """Held-out log loss of every candidate, where each combination has its held-out and its training figures."""
    clicked, impressions = F.col("held_clicked"), F.col("held_impressions")
    chance = lambda prior: F.when(F.col("train_impressions") > 0, _shrunk(prior, *overall, "train_")[0]).otherwise(F.lit(overall[0]))
    losses = [F.sum(_clamped_loss(chance(prior), clicked, impressions)).alias(f"l{i}") for i, prior in enumerate(grid)]
    row = sums.where(impressions > 0).agg(F.sum(impressions).alias("n"), *losses).first()
    return {prior: row[f"l{i}"] / row["n"] for i, prior in enumerate(grid)} if row["n"] else {}


def click_propensity_model(impressions: DataFrame, clicks: DataFrame,
                           grid: Sequence[float] = PRIOR_GRID) -> DataFrame:
    """Per combination: click probability and expected revenue per impression."""
    cutoff = holdout_cutoff(impressions)
    labelled = materialize(labelled_impressions(impressions, clicks, cutoff), "labelled")
    # all figures of a combination in one row, so that the log is added up once for training, scoring and the final fit
    stats = materialize(triple_stats(labelled, {"": F.lit(True), "train_": ~F.col("held_out"), "held_": F.col("held_out")}), "figures")
    sums = materialize(_with_level_sums(stats, ["", "train_"]), "combinations")
    losses = _grid_losses(sums, _overall(sums, "train_"), grid)
    scored = {m: v for m, v in losses.items() if not math.isnan(v)}
    return _fitted(sums, min(scored, key=scored.get) if scored else grid[0])


def recommend_by_expected_revenue(model: DataFrame, k: int = 5) -> DataFrame:
    """Per segment, the k advertisers with the highest expected revenue per impression.

    Unlike the raw-rate recommendations, an advertiser with a handful of
    impressions cannot top a segment on one lucky click: its rate is shrunk
    toward the segment's. Ties go to the lower advertiser id; the null
    advertiser is ranked but left out of the list.
    """
    w = Window.partitionBy(*SEGMENT).orderBy(F.col("expected_revenue").desc_nulls_last(),
                                             F.col("advertiser_id").asc_nulls_last())
    top = model.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "advertiser_id")))
    ids = F.array_compact(F.transform(ordered, lambda s: s["advertiser_id"]))
    return top.groupBy(*SEGMENT).agg(ids.alias("recommended_advertiser_ids"))
