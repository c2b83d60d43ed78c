from adlens.streaming import alerts


def test_late_arrival_corrects_detection_time(spark, tmp_path):
    # Made-up log for the test: the second file brings an earlier landing of a known segment.
    row = "select 'x' id, '{app}' app_id, '1' advertiser_id, 'US' country_code, 'f' source_file, 1L record_no, timestamp'2026-03-{day}T00:00:00Z' landed_at"
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for rows in [(1, "05"), (2, "09")], [(2, "07")]:
        spark.sql(" union all ".join(row.format(app=app, day=day) for app, day in rows)).write.mode("append").parquet(landing)
        alerts.watch_conflicts(spark, landing, out)
    found = alerts.read_alerts(spark, out).selectExpr("id", "segments", "date_format(detected_at, 'dd') day").collect()
    assert [tuple(r) for r in found] == [("x", 2, "07")]
    assert spark.read.parquet(f"{out}/alerts").count() == 1  # the alert is not repeated
