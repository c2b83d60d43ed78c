"""Click attribution: per-id facts on both sides, then one join.

Impression ids repeat and an id can have many clicks, so joining raw rows
would multiply both counts. Each side is aggregated to one row per id (per
segment on the impression side) before the join; that also collapses hot ids
such as the all-zero id with map-side partial aggregation, so no single task
receives a hot id's raw rows.

``scope`` names extra key columns carried by both sides (for example an
``as_of`` cutoff) so that several independent versions of the attribution can
be computed in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.exact import exact_sum


HASHES = 1 << 27  # bits of a bitmap of ids


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``perhaps``: true if their id is in ``ids`` and for few others, found without shuffling ``rows``.

    A bitmap of the hashes of ``ids``, 16 MB at most, goes to every executor.
    """
    hashed = F.pmod(F.xxhash64("id"), F.lit(HASHES))
    bits = ids.where("id is not null").groupBy(F.bitmap_bucket_number(hashed).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(hashed)).alias("_bits"))
    placed = rows.withColumns({"_place": F.when(F.col("id").isNotNull(), F.bitmap_bucket_number(hashed)), "_bit": F.bitmap_bit_position(hashed)})
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    there = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bits), F.col("_place") == F.col("_bucket"), "left").select(*rows.columns, there.alias("perhaps"))


def perhaps_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and few others."""
    return marked(rows, ids).where("perhaps").drop("perhaps")


def clicks_per_impression(clicks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Accepted clicks and their revenue per impression id (exact match)."""
    return clicks.groupBy(*scope, "impression_id").agg(
        F.count(F.lit(1)).alias("clicks"), exact_sum("revenue").alias("revenue")
    )


def impressions_per_id(impressions: DataFrame, dims: Sequence[str] = SEGMENT, scope: Sequence[str] = ()) -> DataFrame:
    """Impression rows per dims and id; all null-id rows of a group form one row."""
    return impressions.groupBy(*scope, *dims, "id").agg(F.count(F.lit(1)).alias("impressions"))


def of_clicked_ids(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """The impression rows whose id has a click; few have, so joins and sums per id stay small.

    Most other rows are left out before anything is shuffled.
    """
    near = perhaps_among(impressions, clicks.select(F.col("impression_id").alias("id")))
    ids = clicks.select(F.col("impression_id").alias("_id")).distinct()
    return near.join(ids, near["id"] == ids["_id"], "left_semi")


def attach_clicks(per_id: DataFrame, per_click_id: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Left join of per-id impression facts to per-id click facts.

    Null ids match nothing; clicks on unknown ids vanish. The join lets the
    optimizer choose: adaptive execution broadcasts the click side only when
    its runtime size is under the broadcast threshold.
    """
    keys = [*scope, "impression_id"]
    right = per_click_id.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "clicks", "revenue")
    cond = [per_id["id"] == right["_r_impression_id"]] + [per_id[s] == right[f"_r_{s}"] for s in scope]
    return per_id.join(right, cond, "left").drop(*[f"_r_{k}" for k in keys])


def attribute_clicks(impressions: DataFrame, clicks: DataFrame, dims: Sequence[str] = SEGMENT,
                     scope: Sequence[str] = ()) -> DataFrame:
    """Per (dims, id): impressions, and the id's clicks and revenue (null if none)."""
    per_id = impressions_per_id(impressions, dims, scope)
    return attach_clicks(per_id, clicks_per_impression(clicks, scope), scope).select(
        *scope, *dims, "id", "impressions", "clicks", "revenue"
    )


def last_row_attribution(impressions: DataFrame) -> DataFrame:
    """Every row of an id goes to the segment of its last row.

    Rows are ordered by landed_at, source_file, record_no; all null ids form
    one group. ``max_by`` aggregates partially on the map side, so a hot id
    costs one small struct per partition.
    """
    order = F.struct("landed_at", "source_file", "record_no")
    last = F.max_by(F.struct(*SEGMENT), order)
    return (
        impressions.groupBy("id")
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("impressions"))
        .select("id", "_last.app_id", "_last.country_code", "impressions")
    )
