"""Integrity checks and data-quality profiles of the landed logs.

An impression id must belong to one segment, or its clicks would be counted
in several; the conflict tables list offenders, and a job that needs the
guarantee fails when they are not empty. The other operators profile field
values, replays and per-file acceptance, to watch the feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.functions.cleaning import is_null_marker, null_if_marker, strict_int
from adlens.operators.clean import judge_clicks


def id_conflicts(impressions: DataFrame, dims: Sequence[str], name: str) -> DataFrame:
    """Non-null ids whose rows show more than one distinct value of ``dims``.

    Null is a value equal to itself. Grouping by (id, dims) first aggregates
    on the map side, so a hot id costs one row per distinct value.
    """
    pairs = impressions.where(F.col("id").isNotNull()).select("id", *dims).distinct()
    return pairs.groupBy("id").agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def segment_conflicts(impressions: DataFrame) -> DataFrame:
    """Ids seen in more than one (app_id, country_code) pair."""
    return id_conflicts(impressions, SEGMENT, "segments")


def app_conflicts(impressions: DataFrame) -> DataFrame:
    """Ids seen under more than one app_id; country is not compared."""
    return id_conflicts(impressions, ["app_id"], "apps")


def segment_conflict_detail(impressions: DataFrame) -> DataFrame:
    """Every segment of every conflicting id, with rows, advertisers and first landing."""
    per_segment = impressions.where(F.col("id").isNotNull()).groupBy("id", *SEGMENT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("advertiser_id").alias("advertisers"),
        F.min("landed_at").alias("first_landed_at"),
    )
    segments = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return per_segment.withColumn("_segments", segments).where(F.col("_segments") > 1).drop("_segments")


def assert_no_segment_conflicts(impressions: DataFrame) -> None:
    """Raise when any id occurs in two segments (an action)."""
    conflicts = segment_conflicts(impressions)
    if not conflicts.isEmpty():
        sample = [r["id"] for r in conflicts.limit(5).collect()]
        raise ValueError(f"impression ids occur in more than one app and country, e.g. {sample}")


def impression_field_quality(log: DataFrame) -> DataFrame:
    """Per field: rows, missing, null markers, unparsable and valid values.

    One pass: a single global aggregation of conditional counts, unpivoted
    into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in ("id", "app_id", "advertiser_id", "country_code"):
        c = F.col(field)
        aggs.append(F.count_if(c.isNull()).alias(f"{field}__missing"))
        aggs.append(F.count_if(is_null_marker(c)).alias(f"{field}__marker"))
        if field in ("app_id", "advertiser_id"):
            bad = c.isNotNull() & ~is_null_marker(c) & strict_int(null_if_marker(c)).isNull()
            aggs.append(F.count_if(bad).alias(f"{field}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{field}__invalid"))
    totals = log.agg(*aggs)
    rows = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"{field}__missing").alias("missing"),
            F.col(f"{field}__marker").alias("marker"),
            F.col(f"{field}__invalid").alias("invalid"),
        )
        for field in ("id", "app_id", "advertiser_id", "country_code")
    ]
    return totals.select("rows", F.inline(F.array(*rows))).select(
        "field", "rows", "missing", "marker", "invalid",
        (F.col("rows") - F.col("missing") - F.col("marker") - F.col("invalid")).alias("valid"),
    )


def nonstandard_country_codes(log: DataFrame) -> DataFrame:
    """Raw country values that are not two letters A-Z, markers excluded."""
    c = F.col("country_code")
    odd = c.isNotNull() & ~is_null_marker(c) & ~c.rlike(r"\A[A-Z]{2}\z")
    return log.where(odd).groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))


def replayed_records(log: DataFrame) -> DataFrame:
    """File elements (source_file, record_no) that occur in more than one row."""
    return (
        log.groupBy("source_file", "record_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("landed_at").alias("deliveries"))
        .where(F.col("rows") > 1)
    )


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Each file element once, from the latest delivery of its file.

    Rows of a file's earlier deliveries are dropped; double loads within the
    latest delivery are identical rows, one of which is kept. The latest
    landing time per file is a map-side partially aggregated max (one row per
    file), joined back on (file, landing time); de-duplication then shuffles
    on (file, record), so even a file holding a large share of all rows is
    spread over many tasks.
    """
    latest = log.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    keep = log.join(latest, ["source_file", "landed_at"], "left_semi").select(*log.columns)
    return keep.dropDuplicates(["source_file", "record_no"])


def click_file_stats(log: DataFrame) -> DataFrame:
    """Rows read, accepted and rejected per click source file."""
    judged = judge_clicks(log)
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("reason").isNull()).alias("success_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.min("landed_at").alias("first_landed_at"),
    )
