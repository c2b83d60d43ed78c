"""Hand-made logs for the reports that judge advertisers, clicks and changes."""

import datetime as dt

from pyspark.sql import functions as F

from adlens.operators.billing import advertiser_billing
from adlens.operators.opportunities import backtest_recommendations, new_advertiser_opportunities
from adlens.operators.recovery import lost_clicks
from adlens.plans import incremental, reports

IMPRESSIONS = "id string, app_id int, country_code string, advertiser_id int, source_file string, record_no long, landed_at timestamp"
CLICKS = "impression_id string, revenue double, landed_at timestamp"


def day(number, hour=0):
    return dt.datetime(2026, 3, number, hour, tzinfo=dt.timezone.utc)


def impressions(spark, rows):
    """Rows of (id, app, country, advertiser, day)."""
    return spark.createDataFrame([(*row[:4], "f", n, day(row[4])) for n, row in enumerate(rows)], IMPRESSIONS)


def clicks(spark, rows):
    return spark.createDataFrame([(id_, revenue, day(landed)) for id_, revenue, landed in rows], CLICKS)


def test_billing_charges_the_last_advertiser_once(spark):
    shown = impressions(spark, [
        ("a", 1, "IT", 7, 1), ("a", 1, "IT", 8, 2), ("b", 1, "IT", 7, 1), ("b", 1, None, 7, 1), ("c", None, None, None, 1), (None, 1, "IT", 9, 1)])
    found = advertiser_billing(shown, clicks(spark, [("a", 1.0, 1), ("a", -0.5, 1), ("b", 2.0, 1), ("c", 4.0, 1), ("zz", 8.0, 1)]))
    assert {tuple(r) for r in found.collect()} == {
        ("billed", 8, 1, "IT", 2, 0.5), ("conflict", None, None, None, 1, 2.0),
        ("no_advertiser", None, None, None, 1, 4.0), ("no_impression", None, None, None, 1, 8.0)}


def test_opportunities_skip_advertisers_already_there(spark):
    rows = [(f"{app}-{adv}", app, "IT", adv, 1) for app, advs in {1: [1, 2, 3, None], 2: [3, 4], 3: [5]}.items() for adv in advs]
    money = clicks(spark, [("1-1", 5.0, 1), ("1-3", 1.0, 1), ("2-4", 3.0, 1), ("3-5", 3.0, 1)])
    found = new_advertiser_opportunities(impressions(spark, rows + [("x", 9, "DE", 1, 1)]), money, k=2)
    lists = {}
    for r in found.orderBy("rank").collect():
        lists.setdefault((r.app_id, r.country_code), []).append(r.advertiser_id)
    assert lists == {(1, "IT"): [4, 5], (2, "IT"): [1, 5], (3, "IT"): [1, 4]}


def test_backtest_compares_within_segments(spark):
    shown = impressions(spark, [
        ("a", 1, "IT", 1, 1), ("b", 1, "IT", None, 9), ("c", 1, "IT", 1, 9), ("d", 1, "IT", 2, 9), ("d", 1, "IT", 2, 9),
        ("e", 2, "IT", 1, 9), ("f", 1, "IT", 1, 15)])
    cutoff = int(day(8).timestamp()) * 1_000_000
    found = backtest_recommendations(shown, clicks(spark, [("a", 1.0, 1), ("c", 3.0, 10), ("d", 1.0, 10), ("c", 9.0, 15)]), [cutoff])
    assert {tuple(r)[1:] for r in found.collect()} == {(True, 1, 1, 1, 3.0, 3.0), (False, 1, 2, 3, 1.0, 1.0 / 3)}


def test_lost_clicks_are_repaired_or_explained(spark):
    shown = impressions(spark, [(id_, 1, "IT", 1, 1) for id_ in ("abc", "Two", "tWo", "é")])
    # made-up clicks, written badly on purpose
    rows = [("ABC ", "$1,5"), ("abc", " 2 "), ("abc", "$ 2"), ("two", "1"), ("É", "1"), (None, "1"), ("na", "1"), ("Two", "1.000,5"), ("abc", "$$1"), ("\tabc", "3")]
    log = spark.createDataFrame(rows, "impression_id string, revenue string").withColumn("source_file", F.lit("f")).withColumn(
        "record_no", F.monotonically_increasing_id()).withColumn("landed_at", F.current_timestamp())
    found = {(r.raw_impression_id, r.raw_revenue): r.reason or (r.impression_id, r.revenue) for r in lost_clicks(shown, log).collect()}
    assert found == {
        ("ABC ", "$1,5"): ("abc", 1.5), ("abc", "$ 2"): ("abc", 2.0), ("two", "1"): "ambiguous_id", ("É", "1"): "unknown_id", (None, "1"): "no_id",
        ("na", "1"): "no_id", ("Two", "1.000,5"): "unreadable_revenue", ("abc", "$$1"): "unreadable_revenue", ("\tabc", "3"): ("abc", 3.0)}


def test_recovery_runs_once(spark, data_root, tmp_path):
    folder, out = str(data_root / "sf0.001"), str(tmp_path / "recovered")
    first = reports.recover_lost_clicks(spark, folder, out).count()
    assert first and first == reports.recover_lost_clicks(spark, folder, out).count()
    accepted, kept = reports.clean_clicks(spark, folder).count(), spark.read.parquet(f"{out}/clicks")
    assert accepted <= kept.count() <= accepted + first


def test_changes_between_two_days(spark, data_root, tmp_path):
    folder, table = str(data_root / "sf0.001"), str(tmp_path / "summary")
    days = incremental.landing_days(spark, folder)
    changed = incremental.summary_snapshot_diff(spark, folder, days[1], days[3], table)
    later = incremental.read_summary_as_of(spark, table, days[3])
    assert changed.count() and changed.agg(F.sum(F.col("impressions_after") - F.col("impressions_before"))).first()[0] == (
        later.agg(F.sum("impressions")).first()[0] - incremental.read_summary_as_of(spark, table, days[1]).agg(F.sum("impressions")).first()[0])
    assert incremental.summary_snapshot_diff(spark, folder, days[3], days[3], table).count() == 0
    before = incremental.read_summary_as_of(spark, table, days[0] - dt.timedelta(days=1))
    assert before.count() == 0 and incremental.summary_changes(before, later).count() == later.count()


def test_rates_join_only_clicked_ids(spark):
    from adlens.operators.attribution import of_clicked_ids

    imps = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, app_id int")
    clicks = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "impression_id string")
    assert sorted(r.app_id for r in of_clicked_ids(imps, clicks).collect()) == [1, 2]


def test_few_rows_are_checked_for_conflicts(spark):
    from adlens.operators.attribution import marked
    from adlens.operators.opportunities import without_conflicts

    imps = spark.range(20_000).selectExpr("concat('id', id) as id", "1 as app_id", "'IT' as country_code")
    second = imps.where("id like '%00'").withColumn("app_id", F.lit(2))
    nothing = spark.createDataFrame([(None, 3, None)], "id string, app_id int, country_code string")
    rows = imps.union(second).union(nothing)
    assert 2 * second.count() <= marked(rows, second).where("perhaps").count() < 450
    assert without_conflicts(rows).count() == 20_000 - second.count() + 1
