from adlens.streaming import sinks

SCHEMA = "k string, v bigint"


def test_batch_folders_snapshots_and_replays(spark, tmp_path):
    table = str(tmp_path / "table")
    write = sinks.batch_folder_writer(table, SCHEMA, ["k"], snapshot_every=2)
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [("c", 4)], [(None, 5)], [("b", 6)]]
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, SCHEMA), n)
    # A replayed batch is skipped: its folder is already committed.
    write(spark.createDataFrame([("a", 100)], SCHEMA), 2)
    latest = {r.k: r.v for r in sinks.latest_per_key(sinks.read_batches(spark, table, SCHEMA), ["k"]).collect()}
    assert latest == {"a": 3, "b": 6, "c": 4, None: 5}
    names = sorted(p.name for p in (tmp_path / "table").iterdir())
    assert "snapshot=2" in names and "snapshot=4" in names
    as_of_3 = {r.k: r.v for r in sinks.latest_per_key(sinks.read_batches(spark, table, SCHEMA, upto=3), ["k"]).collect()}
    assert as_of_3 == {"a": 3, "b": 2, "c": 4, None: 1}


def test_batches_without_success_files_are_read(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        sinks.batch_folder_writer(str(tmp_path / "table"))(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert sinks.read_batches(spark, str(tmp_path / "table"), SCHEMA).count() == 1
