"""Feeds, files and histories with values that break careless readers (all made up for the test)."""

import datetime as dt
from tempfile import TemporaryDirectory

import pytest
from pyspark.sql import functions as F
from fleetfx.operators.history import merge_into_history, read_history
from fleetfx.operators.sketches import stratified_sample
from fleetfx.operators.smoothing import rate_outlier_filter
from fleetfx.schemas import NORMALIZED_RATES, QUOTES, SNAPSHOTS
from fleetfx.sources import snapshots as snap
from fleetfx.sources.feed_fetch import fetch_feeds
from fleetfx.sources.incident_csv import parse_incident_lines, read_incident_csv_positional, read_incident_lines
from fleetfx.sources.tables import table_path


def test_bad_bodies_beside_a_good_one(spark):
    bodies = ["[" * 100_000, '{"a": {"rate": NaN}}', '{"b": {"name": "x\\ud800y"}}', '{"c": {"rates": [1, 2.50, {"k": 1e-05}]}}']
    rows = spark.createDataFrame([("s", None, b) for b in bodies], SNAPSHOTS)
    assert [r["status"] for r in snap.decode_snapshots(rows).collect()] == ["not_json", "not_json", "ok", "ok"]
    found = {r["currency"]: r["fields"] for r in snap.snapshot_scan(rows).collect()}
    assert found == {"b": {"name": "x�y"}, "c": {"rates": '[1, 2.50, {"k": 1e-05}]'}}


def test_large_body_is_stored_whole(spark, tmp_path):
    body = tmp_path / "feed.json"
    body.write_bytes(b"x" * (65 << 20))
    urls = spark.createDataFrame([(f"file://{body}", True), (f"file://{body}", False)], "url string, active boolean")
    assert [r[0] for r in fetch_feeds(urls, active_only=False, parallelism=1).select(F.length("body")).collect()] == [65 << 20]


def test_only_lines_of_eight_fields_are_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,A,V,,,,,x\n2,A,V,,,,,x,more\n3,A\n")
    with pytest.raises(Exception, match="line 2 of a.csv has 9 fields|line 3 of a.csv has 2 fields"):
        read_incident_csv_positional(spark, str(tmp_path)).count()
    with TemporaryDirectory() as other:
        named = read_incident_csv_positional(spark, str(tmp_path), f"{other}/rejects")
        assert [r["incident_id"] for r in named.collect()] == ["1"]
        rejects = [tuple(r) for r in spark.read.parquet(f"{other}/rejects").orderBy("line_no").collect()]
    assert rejects == [("a.csv", 2, "2,A,V,,,,,x,more", "field_count"), ("a.csv", 3, "3,A", "field_count")]


def test_files_cut_into_parts_keep_line_numbers(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    texts = {"a.csv": [f"{i},é" + "x" * (i % 90) + "\r" * (i % 2) for i in range(300)], "sub/b.csv": ["", "one", "", "two"], "c d+50% é.csv": ["y" * 2000, "z"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "500")
    try:
        # No task gets more of a file than such a part, and the lines aren't shuffled.
        scanned = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters
        frame = read_incident_lines(spark, str(tmp_path))
        leaves = scanned.asJava(frame._jdf.queryExecution().sparkPlan().collectLeaves())
        text = [leaf for leaf in leaves if leaf.relation().fileFormat().toString() == "Text"]
        assert text and all(leaf.inputRDDs().head().getNumPartitions() > 20 for leaf in text)
        assert "Exchange hashpartitioning" not in frame._jdf.queryExecution().executedPlan().toString()
        found = {(r["file_name"], r["line_no"]): r["line"] for r in frame.collect()}
    finally:
        spark.conf.set(size, usual)
    assert found == {(n, i): x for n, lines in texts.items() for i, x in enumerate(lines, 1)}


def test_history_keeps_rows_without_a_day(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    day = dt.datetime(2024, 4, 4)
    for key, at in (("a", None), ("b", None), ("c", day), ("d", day), ("a", None)):
        merge_into_history(spark.createDataFrame([("s", at, key, "A", 1.0, None, None)], NORMALIZED_RATES), str(tmp_path / "history"))
    assert sorted(r["currency"] for r in read_history(spark, str(tmp_path / "history")).collect()) == ["a", "b", "c", "d"]


def test_sample_does_not_depend_on_splits(spark, tables_dir):
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = spark.read.parquet(table_path(tables_dir, "vehicle_incidents"))
        found.append(sorted(map(str, stratified_sample(rows, F.col("incident_type"), {"A": 0.1}, 0.01, 5).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_clipping_runs_until_nothing_changes(spark):
    # Each outlier hides the next smaller one, so every round removes one rate.
    rates = [1.0 + i % 2 for i in range(40)] + [float(10**k) for k in range(2, 14)]
    day = dt.datetime(2024, 4, 4)
    rows = [("a", "A", r, day.date(), None, day, i, "s", day) for i, r in enumerate(rates)]
    found = rate_outlier_filter(spark.createDataFrame(rows, QUOTES)).first()
    assert (found["n_kept"], found["n_removed"], found["clean_mean"]) == (40, 12, 1.5)
