"""Batch jobs over the impression and click logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.cleaning import NULL_MARKERS
from adlens.operators import approx, attribution, billing, clean, diagnostics, opportunities, propensity, quality, recommend, recovery, summary
from adlens.session import work_dir
from adlens.sources import export
from adlens.sources.atomic import write_once, write_tables_once
from adlens.sources.tables import click_log, impression_log

# Ends of the reporting weeks of March 2026.
WEEK_ENDS = ("2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29")


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_impressions(impression_log(spark, tables_dir))


def _impressions_with_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned impressions for jobs that only use non-null ids.

    A null raw id stays null when cleaned, so those rows are dropped on the
    raw column, where the filter reaches the Parquet scan.
    """
    return clean.clean_impressions(impression_log(spark, tables_dir).where(F.col("id").isNotNull()))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_clicks(click_log(spark, tables_dir))


# Cleaning and quarantine

def clean_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed impressions, one per landed row; bad fields become null."""
    return _impressions(spark, tables_dir)


def clean_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks: usable impression id and finite revenue."""
    return _clicks(spark, tables_dir)


def click_rejects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected click rows with raw values and the reason, written to a quarantine table.

    The table is written once at ``quarantine_dir`` (by default a new folder
    under the checkpoint root) and its rows are returned.
    """
    path = quarantine_dir or work_dir(spark, "click-quarantine")
    write_once(clean.click_rejects(click_log(spark, tables_dir)), path)
    return spark.read.parquet(path)


def click_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, accepted and rejected per click source file."""
    return quality.click_file_stats(click_log(spark, tables_dir))


def impression_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, marker, unparsable and valid counts per impression field."""
    return quality.impression_field_quality(impression_log(spark, tables_dir))


def nonstandard_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country values other than two letters A-Z, with counts."""
    return quality.nonstandard_country_codes(impression_log(spark, tables_dir))


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression file elements landed more than once."""
    return quality.replayed_records(impression_log(spark, tables_dir))


def deduplicate_impression_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression file element once, from its file's latest delivery."""
    return quality.deduplicate_log(impression_log(spark, tables_dir))


def daily_landing_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows, files and accepted rows per UTC day and feed."""
    return diagnostics.daily_landing_volumes(impression_log(spark, tables_dir),
                                             clean.judge_clicks(click_log(spark, tables_dir)))


# Integrity

def segment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring in more than one app and country."""
    return quality.segment_conflicts(_impressions_with_id(spark, tables_dir))


def app_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring under more than one app."""
    return quality.app_conflicts(_impressions_with_id(spark, tables_dir))


def segment_conflict_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every segment of each conflicting id."""
    return quality.segment_conflict_detail(_impressions_with_id(spark, tables_dir))


def multi_advertiser_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids recorded under more than one advertiser."""
    return recommend.multi_advertiser_ids(_impressions_with_id(spark, tables_dir))


# Attribution

def clicks_per_impression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks and revenue per clicked id."""
    return attribution.clicks_per_impression(_clicks(spark, tables_dir))


def impressions_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression rows per app, country and id."""
    return attribution.impressions_per_id(_impressions(spark, tables_dir))


def attribute_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's clicks and revenue beside its impressions in each segment."""
    return attribution.attribute_clicks(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def last_row_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id with the segment of its last row and its row count."""
    return attribution.last_row_attribution(_impressions(spark, tables_dir))


# Report 1 and its views

def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and revenue per app and country."""
    return summary.segment_summary(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def summary_by_last_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with every id counted in the segment of its last row."""
    return summary.summary_by_last_row(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def segments_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 segments by revenue, unclicked ones with null metrics."""
    unfilled = summary.segment_summary(_impressions(spark, tables_dir), _clicks(spark, tables_dir), zero_fill=False)
    return summary.segments_by_revenue(unfilled)


def segment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with click-through rate and revenue per impression and click."""
    return summary.segment_rates(segment_summary(spark, tables_dir))


def summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows with per-app, per-country and overall totals."""
    return summary.summary_rollup(segment_summary(spark, tables_dir))


def unclicked_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments with impressions but no attributed click."""
    imps = _impressions(spark, tables_dir)
    return summary.unclicked_segments(summary.segment_summary(imps, _clicks(spark, tables_dir)), imps)


def top_apps_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten apps with most revenue in each country."""
    return summary.top_apps_per_country(segment_summary(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals tying the summary to the input rows."""
    log = impression_log(spark, tables_dir)
    imps = clean.clean_impressions(log)
    clicks = _clicks(spark, tables_dir)
    return summary.reconcile_totals(log, imps, clicks, summary.segment_summary(imps, clicks))


# Report 2 and advertiser views

def advertiser_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per impression per segment and advertiser."""
    return recommend.advertiser_rates(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def rank_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers ranked by rate within each segment."""
    ranked = recommend.rank_advertisers(advertiser_rates(spark, tables_dir))
    return ranked.select("app_id", "country_code", "advertiser_id", "rate", F.col("rank").cast("int"))


def top_advertisers(spark: SparkSession, tables_dir: str, k: int = recommend.DEFAULT_K) -> DataFrame:
    """The first k ranked advertisers of every segment."""
    top = recommend.top_advertisers(advertiser_rates(spark, tables_dir), k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def recommend_advertisers(spark: SparkSession, tables_dir: str, k: int = recommend.DEFAULT_K) -> DataFrame:
    """Recommended advertiser ids per segment, best first."""
    return recommend.recommend_advertisers(_impressions(spark, tables_dir), _clicks(spark, tables_dir), k)


def smoothed_advertiser_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers ranked by a rate shrunk toward the segment average."""
    return recommend.smoothed_advertiser_rates(advertiser_rates(spark, tables_dir))


def advertiser_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks, revenue and segments per advertiser."""
    return recommend.advertiser_totals(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def recommendations_as_of_week_end(spark: SparkSession, tables_dir: str, week_ends: Sequence[str] = WEEK_ENDS) -> DataFrame:
    """The recommendations as they stood at 00:00 UTC of each of the given days."""
    return recommend.recommendations_as_of(_impressions(spark, tables_dir), _clicks(spark, tables_dir), _midnights(week_ends))


def _midnights(days: Sequence[str]) -> list[int]:
    """00:00 UTC of each day, in epoch microseconds."""
    return [int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000 for day in days]


def backtest_recommendations(spark: SparkSession, tables_dir: str, week_ends: Sequence[str] = WEEK_ENDS[:3]) -> DataFrame:
    """Revenue per impression of recommended and other advertisers in the week after each of the given days."""
    return opportunities.backtest_recommendations(_impressions(spark, tables_dir), _clicks(spark, tables_dir), _midnights(week_ends))


def new_advertiser_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers that never ran in a segment but pay well in the country's other apps."""
    return opportunities.new_advertiser_opportunities(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def advertiser_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click charged once to one advertiser, or counted under the reason why not."""
    impressions = clean.clean_impressions(quality.deduplicate_log(impression_log(spark, tables_dir)))
    return billing.advertiser_billing(impressions, clean.clean_clicks(quality.deduplicate_log(click_log(spark, tables_dir))))


def recover_lost_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks with badly written ids or revenues, repaired.

    ``out_dir`` (by default a new folder under the checkpoint root) gets two
    tables in one step: ``clicks``, the accepted clicks with the saved ones
    added, and ``quarantine``, those that stay lost, with the reason. A second
    run finds them there and adds nothing.
    """
    path = out_dir or work_dir(spark, "recovered-clicks")
    lost = recovery.lost_clicks(_impressions_with_id(spark, tables_dir), click_log(spark, tables_dir))
    saved = lost.where("reason is null").drop("reason")
    accepted = _clicks(spark, tables_dir).join(saved.select("source_file", "record_no", "landed_at"), ["source_file", "record_no", "landed_at"], "left_anti")
    both = accepted.select("impression_id", "revenue", "source_file", "record_no", "landed_at").unionByName(saved, allowMissingColumns=True)
    write_tables_once(spark, {"clicks": both, "quarantine": lost.where("reason is not null")}, path)
    repaired = spark.read.parquet(f"{path}/clicks").where("raw_impression_id is not null")
    return repaired.select("impression_id", "revenue", "raw_impression_id", "raw_revenue", "source_file", "record_no", "landed_at")


# Diagnostics

def id_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids against rows per segment."""
    return diagnostics.id_duplication(_impressions(spark, tables_dir))


def advertiser_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct advertisers against rows per segment."""
    return diagnostics.advertiser_coverage(_impressions(spark, tables_dir))


def clicks_per_id_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids per number of accepted clicks."""
    return diagnostics.clicks_per_id_histogram(_clicks(spark, tables_dir))


def impression_repeat_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids per number of impression rows."""
    return diagnostics.impression_repeat_histogram(_impressions_with_id(spark, tables_dir))


def top_clicked_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most clicked ids."""
    return diagnostics.top_clicked_ids(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked ids that match no impression."""
    return diagnostics.orphan_clicks(_impressions_with_id(spark, tables_dir), _clicks(spark, tables_dir))


def click_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per whole hour after the id's first impression landed."""
    return diagnostics.click_lag_distribution(_impressions_with_id(spark, tables_dir), _clicks(spark, tables_dir))


def clicks_before_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that landed before their impression."""
    return diagnostics.clicks_before_impressions(_impressions_with_id(spark, tables_dir), _clicks(spark, tables_dir))


def _segment_rows(spark: SparkSession, tables_dir: str, app: int | None, country: str | None) -> DataFrame:
    """Cleaned impressions, pre-filtered on raw columns where the segment allows.

    A non-null app needs a non-null raw app_id, and a country that is not a
    null marker equals the raw value exactly; both filters reach the scan.
    """
    log = impression_log(spark, tables_dir)
    if app is not None:
        log = log.where(F.col("app_id").isNotNull())
    if country is not None and country.upper() not in NULL_MARKERS:
        log = log.where(F.col("country_code") == F.lit(country))
    return clean.clean_impressions(log)


def segment_detail(spark: SparkSession, tables_dir: str, app: int | None = 17, country: str | None = "US") -> DataFrame:
    """One segment's impression rows beside the clicks on each."""
    rows = _segment_rows(spark, tables_dir, app, country)
    return diagnostics.segment_detail(rows, _clicks(spark, tables_dir), app, country)


def segment_clicks(spark: SparkSession, tables_dir: str, app: int | None = 17, country: str | None = "US") -> DataFrame:
    """Accepted clicks on any impression of one segment."""
    rows = _segment_rows(spark, tables_dir, app, country)
    return diagnostics.segment_clicks(rows, _clicks(spark, tables_dir), app, country)


# Approximate

def approx_distinct_ids_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per segment."""
    return approx.approx_distinct_ids_per_segment(_impressions(spark, tables_dir))


def approx_distinct_advertisers_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct advertisers per segment."""
    return approx.approx_distinct_advertisers_per_segment(_impressions(spark, tables_dir))


def approx_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct impression and clicked ids per landing day."""
    return approx.approx_daily_reach(_impressions(spark, tables_dir), clean.judge_clicks(click_log(spark, tables_dir)))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue quantiles of the attributed clicks per segment."""
    return approx.approx_revenue_quantiles(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


# Report files

def write_summary_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the summary as one JSON array file and return the file's rows."""
    path = path or f"{work_dir(spark, 'summary')}/summary.json"
    export.write_summary(segment_summary(spark, tables_dir), path)
    return export.read_json_array(spark, path, export.SUMMARY_SCHEMA)


def write_recommendations_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the recommendations as one JSON array file and return the file's rows."""
    path = path or f"{work_dir(spark, 'recommendations')}/recommendations.json"
    export.write_recommendations(recommend_advertisers(spark, tables_dir), path)
    return export.read_json_array(spark, path, export.RECOMMENDATIONS_SCHEMA)


# Batch definitions of the continuous reports

def hourly_click_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed clicks and revenue per click hour and segment."""
    return diagnostics.hourly_click_revenue(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def hourly_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows, rejects and reject share per landing hour."""
    return diagnostics.hourly_reject_rates(clean.judge_clicks(click_log(spark, tables_dir)))


def conflict_detection_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting ids with their segment count and detection time."""
    return diagnostics.conflict_detection_times(_impressions_with_id(spark, tables_dir))


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned click probability and expected revenue per app, country and advertiser."""
    return propensity.click_propensity_model(_impressions(spark, tables_dir), _clicks(spark, tables_dir))


def propensity_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers per segment ranked by the propensity model's expected revenue."""
    return propensity.recommend_by_expected_revenue(click_propensity_model(spark, tables_dir))
