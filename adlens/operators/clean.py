"""Typing and cleaning of the impression and click logs.

Impressions are never dropped: a bad field becomes null and the row stays, so
impression counts always equal landed rows. Clicks are the only source of
revenue, so a click without a usable impression id or a finite revenue is set
aside in a quarantine with the reason, and the two parts always add up to the
log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.cleaning import null_if_marker, strict_decimal, strict_int

LINEAGE = ("source_file", "record_no", "landed_at")

INVALID_IMPRESSION_ID = "invalid_impression_id"
INVALID_REVENUE = "invalid_revenue"


def clean_impressions(log: DataFrame) -> DataFrame:
    """Typed impressions, one row per log row.

    id and country_code lose null markers and are otherwise verbatim;
    app_id and advertiser_id are strict 32-bit integers or null.
    """
    lineage = [c for c in LINEAGE if c in log.columns]
    return log.select(
        null_if_marker("id").alias("id"),
        strict_int(null_if_marker("app_id")).alias("app_id"),
        null_if_marker("country_code").alias("country_code"),
        strict_int(null_if_marker("advertiser_id")).alias("advertiser_id"),
        *lineage,
    )


def judge_clicks(log: DataFrame) -> DataFrame:
    """Click log rows with typed ``clean_id``, ``clean_revenue`` and ``reason``.

    reason is null for an accepted row; otherwise the id is judged first.
    """
    clean_id = null_if_marker("impression_id")
    clean_revenue = strict_decimal("revenue")
    reason = F.when(clean_id.isNull(), F.lit(INVALID_IMPRESSION_ID)).when(
        clean_revenue.isNull(), F.lit(INVALID_REVENUE)
    )
    return log.select("*", clean_id.alias("clean_id"), clean_revenue.alias("clean_revenue"), reason.alias("reason"))


def accepted_clicks(judged: DataFrame) -> DataFrame:
    lineage = [c for c in LINEAGE if c in judged.columns]
    return judged.where(F.col("reason").isNull()).select(
        F.col("clean_id").alias("impression_id"), F.col("clean_revenue").alias("revenue"), *lineage
    )


def rejected_clicks(judged: DataFrame) -> DataFrame:
    lineage = [c for c in LINEAGE if c in judged.columns]
    return judged.where(F.col("reason").isNotNull()).select("impression_id", "revenue", *lineage, "reason")


def clean_clicks(log: DataFrame) -> DataFrame:
    """Accepted clicks: a usable impression id and a finite revenue, typed.

    A null id or revenue is always rejected, so those rows are filtered on
    the raw columns first, where the filter reaches the Parquet scan.
    """
    present = log.where(F.col("impression_id").isNotNull() & F.col("revenue").isNotNull())
    return accepted_clicks(judge_clicks(present))


def click_rejects(log: DataFrame) -> DataFrame:
    """The quarantine: rejected click rows with their raw values and reason."""
    return rejected_clicks(judge_clicks(log))
