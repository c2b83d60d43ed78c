"""Both reports, kept current while raw impression and click files are delivered.

A corrected file takes back what its earlier delivery said: the impressions,
clicks and revenue of the old rows leave the reports as the new rows enter.
After each micro-batch only segments that these rows touch are computed anew,
from the current rows of all files, so nothing is subtracted, no rounding error
builds up, and the result does not depend on how deliveries were grouped. A
segment left without impressions is written with null figures, which removes it.

While an impression id occurs in two segments no report is written; the
segments wait for a correction. What has changed since the last report follows
from the written tables alone, so a restart continues where the last run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import SEGMENT
from adlens.operators.quality import assert_no_segment_conflicts, segment_conflicts
from adlens.operators.recommend import DEFAULT_K, recommend_advertisers
from adlens.operators.summary import segment_summary
from adlens.session import materialize
from adlens.sources import export
from adlens.streaming import ingest, sinks

REPORT_SCHEMA = "app_id int, country_code string, impressions bigint, clicks bigint, revenue double, recommended_advertiser_ids array<int>"


def _same_segment(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in SEGMENT]


def touched_segments(impressions: DataFrame, changed_impressions: DataFrame, changed_clicks: DataFrame) -> DataFrame:
    """Segments whose figures can differ once impressions and clicks have changed.

    These are the segments of the changed impressions, and those where an id
    with changed clicks occurs.
    """
    clicked = changed_clicks.select(F.col("impression_id").alias("id")).distinct()
    return changed_impressions.select(*SEGMENT).union(impressions.join(clicked, "id", "left_semi").select(*SEGMENT)).distinct()


def segment_reports(segments: DataFrame, impressions: DataFrame, clicks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Summary and recommendations of ``segments``; those without impressions have null figures."""
    own = impressions.join(segments, _same_segment(impressions, segments), "left_semi")
    summary, lists = segment_summary(own, clicks), recommend_advertisers(own, clicks, k)
    rows = segments.join(summary, _same_segment(segments, summary), "left").select(*[segments[c] for c in SEGMENT], "impressions", "clicks", "revenue")
    rows = rows.join(lists, _same_segment(rows, lists), "left").select(*[rows[c] for c in rows.columns], "recommended_advertiser_ids")
    none = F.when(F.col("impressions").isNotNull(), F.array().cast("array<int>"))
    return rows.withColumn("recommended_advertiser_ids", F.coalesce("recommended_advertiser_ids", none))


def _update(spark: SparkSession, out_dir: str, batch_id: int, k: int) -> None:
    """Write the rows of all segments touched since the last report, unless an id is in two segments."""
    last = sinks.last_batch(spark, f"{out_dir}/reports")
    if last is not None and last >= batch_id:
        return
    now = materialize(ingest.latest_valid(spark, out_dir, batch_id), "deliveries")
    before = ingest.latest_valid(spark, out_dir, last) if last is not None else now.limit(0)
    changed = now.exceptAll(before).union(before.exceptAll(now))
    rows = ingest.elements_of(spark, out_dir, changed)
    elements = ingest.elements_of(spark, out_dir, now)
    impressions, clicks = ingest.impressions_of(elements), ingest.clicks_of(elements)

    # the last report had no conflict, so a new one shows among the changed ids
    ids = ingest.impressions_of(rows).select("id").distinct()
    if not segment_conflicts(impressions.join(ids, "id", "left_semi")).isEmpty():
        return
    segments = materialize(touched_segments(impressions, ingest.impressions_of(rows), ingest.clicks_of(rows)), "segments")
    sinks.batch_folder_writer(f"{out_dir}/reports", REPORT_SCHEMA, SEGMENT)(segment_reports(segments, impressions, clicks, k), batch_id)
    reports = read_reports(spark, out_dir)
    export.write_summary(reports, f"{out_dir}/summary.json")
    export.write_recommendations(reports, f"{out_dir}/recommendations.json")


def report_continuously(spark: SparkSession, landing_dir: str, out_dir: str, k: int = DEFAULT_K, max_files: int | None = None) -> None:
    """Process all deliveries that have landed in ``landing_dir``; keep tables and both report files under ``out_dir``.

    Rejected elements and invalid deliveries are found with
    ``ingest.read_rejects`` and ``ingest.read_invalid_deliveries``. The run
    fails if an id is still in two segments after the last delivery.
    """
    ingest.ingest_continuously(spark, landing_dir, out_dir, max_files, lambda own, batch_id: _update(own, out_dir, batch_id, k))
    if sinks.last_batch(spark, f"{out_dir}/reports") != sinks.last_batch(spark, f"{out_dir}/deliveries"):
        assert_no_segment_conflicts(ingest.read_impressions(spark, out_dir))


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both reports as last written, one row per segment."""
    rows = sinks.latest_per_key(sinks.read_batches(spark, f"{out_dir}/reports", REPORT_SCHEMA), SEGMENT)
    return rows.where("impressions is not null")
