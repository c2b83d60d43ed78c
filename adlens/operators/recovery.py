"""Clicks that the reports lose to badly written ids or revenues, and how to win them back."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.cleaning import null_if_marker, strict_decimal

NO_ID = "no_id"
UNKNOWN_ID = "unknown_id"
AMBIGUOUS_ID = "ambiguous_id"
UNREADABLE_REVENUE = "unreadable_revenue"


def _plain(text: Column | str) -> Column:
    """Text without white space at both ends and with A-Z in lower case."""
    return F.translate(F.regexp_replace(text, r"\A\s+|\s+\z", ""), ascii_uppercase, ascii_lowercase)


def repaired_revenue(text: Column | str) -> Column:
    """The revenue of a text, also with a leading ``$`` or a decimal comma; else null."""
    text = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.regexp_replace(text, r"\A\s+|\s+\z", ""), r"\A\$", "")
    comma = bare.rlike(r"\A[^,.]*,[^,.]*\z")
    return F.coalesce(strict_decimal(text), strict_decimal(F.when(comma, F.replace(bare, F.lit(","), F.lit("."))).otherwise(bare)))


def lost_clicks(impressions: DataFrame, log: DataFrame) -> DataFrame:
    """Every click row that no report counts, repaired where that is possible.

    ``impressions`` are cleaned, ``log`` is the raw click log. A row is saved
    if its id, apart from white space around it and the case of letters, is
    that of exactly one impression id, and its revenue can be read; ``reason``
    is then null, and ``impression_id`` and ``revenue`` hold the repaired
    values. The raw texts stay in ``raw_impression_id`` and ``raw_revenue``.
    """
    ids = impressions.where(F.col("id").isNotNull()).select("id").distinct()
    spelled = ids.groupBy(_plain("id").alias("plain")).agg(F.count(F.lit(1)).alias("spellings"), F.min("id").alias("only"))
    # each spelling that clicks use is looked up once, however many clicks it has
    used = log.select("impression_id").distinct().where(null_if_marker("impression_id").isNotNull())
    known = used.join(ids, used["impression_id"] == ids["id"], "left").withColumn("plain", _plain("impression_id"))
    found = known.join(spelled, "plain", "left").select(
        F.col("impression_id").alias("spelling"), F.coalesce("id", F.when(F.col("spellings") == 1, F.col("only"))).alias("meant"),
        F.col("id").isNotNull().alias("exact"), (F.col("spellings") > 1).alias("ambiguous"))

    rows = log.join(found, log["impression_id"] == found["spelling"], "left").withColumn("repaired", repaired_revenue("revenue"))
    lost = rows.where(~(F.coalesce("exact", F.lit(False)) & strict_decimal("revenue").isNotNull()))
    reason = (
        F.when(F.col("spelling").isNull(), NO_ID).when(F.col("meant").isNull() & F.coalesce("ambiguous", F.lit(False)), AMBIGUOUS_ID)
        .when(F.col("meant").isNull(), UNKNOWN_ID).when(F.col("repaired").isNull(), UNREADABLE_REVENUE)
    )
    return lost.select(
        F.col("meant").alias("impression_id"), F.col("repaired").alias("revenue"), F.col("impression_id").alias("raw_impression_id"),
        F.col("revenue").alias("raw_revenue"), "source_file", "record_no", "landed_at", reason.alias("reason"))
