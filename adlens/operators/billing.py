"""Exclusive attribution: every click goes to exactly one advertiser, or to the reason why none can be charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens import SEGMENT

BILLED = "billed"
NO_IMPRESSION = "no_impression"
CONFLICT = "conflict"
NO_ADVERTISER = "no_advertiser"


def advertiser_billing(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks and amount per status, advertiser and segment.

    A click is charged to the advertiser of the last impression row with its
    id (by landed_at, source_file, record_no). Ids found in two segments are
    not charged. Both inputs are cleaned logs without double loads (see
    ``deduplicate_log``). Clicks are added up per id before the join and an
    id's impressions are one row by then, so no click can count twice and a
    hot id is a single row on either side.
    """
    segment = F.struct(*SEGMENT)
    last = F.max_by(F.struct("advertiser_id", *SEGMENT), F.struct("landed_at", "source_file", "record_no"))
    per_id = impressions.where(F.col("id").isNotNull()).groupBy("id").agg(
        last.alias("last"), (~F.min(segment).eqNullSafe(F.max(segment))).alias("conflict"))
    charges = clicks.groupBy("impression_id").agg(F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("amount"))
    status = (
        F.when(F.col("id").isNull(), NO_IMPRESSION).when(F.col("conflict"), CONFLICT)
        .when(F.col("last.advertiser_id").isNull(), NO_ADVERTISER).otherwise(BILLED)
    )
    judged = charges.join(per_id, charges["impression_id"] == per_id["id"], "left").withColumn("status", status)
    known = F.col("status").isin(BILLED, NO_ADVERTISER)
    dims = [F.when(known, F.col(f"last.{name}")).alias(name) for name in ("advertiser_id", *SEGMENT)]
    return judged.groupBy("status", *dims).agg(F.sum("clicks").alias("clicks"), F.sum("amount").alias("amount"))
