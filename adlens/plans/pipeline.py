"""The batch job: landed files in, both report files out.

Loads the latest delivery of every landed impression and click file, checks
that no impression id occurs in two segments (failing before anything is
written), computes the summary and the recommendations, and writes both as
JSON array files, replacing earlier ones. The feed is parsed once into one
table of judged elements, written once to the shared checkpoint folder: the
load counts, the conflict check and both reports read it, and a lost executor
then costs a re-read of that table rather than a re-parse of the feed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.operators.quality import assert_no_segment_conflicts
from adlens.operators.recommend import DEFAULT_K, recommend_advertisers
from adlens.operators.summary import segment_summary
from adlens.session import checkpoint_root, materialize, remove_folder, work_dir
from adlens.sources import export, feed
from adlens.sources.tables import feed_files

log = logging.getLogger(__name__)


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False,
                k: int = DEFAULT_K, rejects_dir: str | None = None) -> DataFrame:
    """Run the whole job over the ``feed_files`` table of a tables folder."""
    return run_reports_on_feed(spark, feed_files(spark, tables_dir), out_dir, strict, k, rejects_dir)


def run_reports_from_files(spark: SparkSession, impression_paths, click_paths, out_dir: str | None = None,
                           strict: bool = True, k: int = DEFAULT_K, rejects_dir: str | None = None) -> DataFrame:
    """Run the whole job over landed JSON-array files (paths, folders or globs).

    Strict by default: a file that is not a JSON array fails the job.
    """
    landed = feed.read_landed_files(spark, impression_paths, feed.IMPRESSIONS).unionByName(
        feed.read_landed_files(spark, click_paths, feed.CLICKS))
    return run_reports_on_feed(spark, landed, out_dir, strict, k, rejects_dir)


def run_reports_on_feed(spark: SparkSession, deliveries: DataFrame, out_dir: str | None = None,
                        strict: bool = False, k: int = DEFAULT_K, rejects_dir: str | None = None) -> DataFrame:
    """Run the whole job over feed rows; returns the summary beside the recommendations.

    ``out_dir`` receives ``summary.json`` and ``recommendations.json``
    (replacing earlier ones); by default it is a new folder under the
    checkpoint root. Per-file load counts are logged in total and written as
    a table to a new folder under the checkpoint root. Rejected elements are
    set aside as a table with their file, position, reason and text in
    ``rejects_dir``, which must not exist yet; by default it is a new folder
    under the checkpoint root, too. ``strict`` fails the job on any landed
    file that is not a JSON array.
    """
    checkpoint_root(spark)
    out_dir = out_dir or work_dir(spark, "reports")
    parsed_dir = work_dir(spark, "elements")
    try:
        parsed = feed.parse_feed(deliveries, strict)
        parsed.write.parquet(parsed_dir)
        summary, recs = _write_reports(spark.read.schema(parsed.schema).parquet(parsed_dir), out_dir, k, rejects_dir)
    finally:
        remove_folder(spark, parsed_dir)

    s, r = summary.alias("s"), recs.alias("r")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in SEGMENT]
    empty = F.array().cast("array<int>")
    return s.join(r, cond, "left").select(
        *[F.col(f"s.{c}").alias(c) for c in SEGMENT], "s.impressions", "s.clicks", "s.revenue",
        F.coalesce(F.col("r.recommended_advertiser_ids"), empty).alias("recommended_advertiser_ids"),
    )


def _write_reports(elements: DataFrame, out_dir: str, k: int, rejects_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Check judged elements, then write counts, rejects and both reports; returns the reports' rows."""
    spark = elements.sparkSession
    stats = feed.stats_of(elements)
    totals = stats.agg(F.count(F.lit(1)).alias("files"), F.sum("total_rows").alias("read"),
                       F.sum("success_rows").alias("accepted"), F.sum("rejected_rows").alias("rejected")).first()
    log.info("loaded %s files: %s elements read, %s accepted, %s rejected",
             totals["files"], totals["read"], totals["accepted"], totals["rejected"])
    accepted = elements.where(F.col("record_no").isNotNull() & F.col("reason").isNull())
    impressions = accepted.where(F.col("kind") == feed.IMPRESSIONS).select("data_source", "record_no",
                                                                          *feed.IMPRESSION_FIELDS)
    clicks = accepted.where(F.col("kind") == feed.CLICKS).select("data_source", "record_no", *feed.CLICK_FIELDS)

    assert_no_segment_conflicts(impressions)

    stats_dir = work_dir(spark, "load-stats")
    stats.write.parquet(stats_dir)
    rejects_dir = rejects_dir or work_dir(spark, "rejects")
    feed.rejects_of(elements).write.parquet(rejects_dir)
    log.info("per-file load counts: %s; rejected elements: %s", stats_dir, rejects_dir)
    summary = materialize(segment_summary(impressions, clicks), "summary")
    recs = materialize(recommend_advertisers(impressions, clicks, k), "recommendations")
    export.write_summary(summary, f"{out_dir}/summary.json")
    export.write_recommendations(recs, f"{out_dir}/recommendations.json")
    return summary, recs
