"""Streaming jobs on small inputs written by the test, landed in several arrivals."""

import datetime as dt
import os
import tempfile

from fleetfx.schemas import INCIDENTS, QUOTES, SNAPSHOTS
from fleetfx.sources.feed_fetch import land_snapshots
from fleetfx.streaming.accident_counts import STATE_SCHEMA, read_accident_counts, run_accident_counts
from fleetfx.streaming.ingest import ingest_snapshot_files, read_rate_history
from fleetfx.streaming.quote_days import default_state_dir, read_quote_days, run_quote_days
from fleetfx.streaming.versions import latest_version


def _dirs(*names):
    root = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(root, n) for n in names]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_donor_moves_accidents_to_the_corrected_label(spark):
    landing, table, ckpt = _dirs("landing", "table", "ckpt")
    # Incident rows made up for the test.
    first = [
        (10, "I", "V1", "Oak", None, 2001, None, "later sale"),
        (11, "A", "V1", None, None, None, None, "accident"),
        (12, "A", "V1", None, None, None, None, "accident"),
        (20, "I", "V2", "Ash", None, 2002, None, "sale"),
        (21, "A", "V2", None, None, None, None, "accident"),
    ]
    _land(spark, first, INCIDENTS, landing)
    run_accident_counts(spark, landing, table, ckpt)
    assert _bag(read_accident_counts(spark, table)) == [("Ash-2002", 1), ("Oak-2001", 2)]

    # A record with a smaller incident_id arrives later and becomes V1's donor.
    _land(spark, [(5, "R", "V1", "Elm", None, 1999, None, "early repair")], INCIDENTS, landing)
    run_accident_counts(spark, landing, table, ckpt)
    assert _bag(read_accident_counts(spark, table)) == [("Ash-2002", 1), ("Elm-1999", 2)]

    run_accident_counts(spark, landing, table, ckpt)
    assert _bag(read_accident_counts(spark, table)) == [("Ash-2002", 1), ("Elm-1999", 2)]


def test_vehicle_state_is_a_table_with_one_row_per_vehicle(spark):
    landing, table, ckpt = _dirs("landing", "table", "ckpt")
    # Incident rows made up for the test.
    rows = [
        (3, "I", None, "Oak", None, 2001, None, "sale"),
        (4, "A", None, "Ash", None, 2002, None, "accident"),
        (5, "A", "V1", "Elm", None, None, None, "accident"),
    ]
    for row in rows:
        _land(spark, [row], INCIDENTS, landing)
    run_accident_counts(spark, landing, table, ckpt, max_files_per_trigger=1)
    state = latest_version(spark, f"{ckpt}/vehicle_state", STATE_SCHEMA)
    assert {r.vin_number: (r.donor and tuple(r.donor), r.n_accidents) for r in state.collect()} == {
        None: ((3, "Oak", 2001), 1),
        "V1": (None, 1),
    }
    assert _bag(read_accident_counts(spark, table)) == [("Oak-2001", 1)]


def _quote(qid, code, rate, quoted_at, received_at):
    return ("c", code, rate, quoted_at.date(), "n", quoted_at, qid, "test://feed", received_at)


def test_quote_days_ignore_and_count_late_quotes(spark):
    landing, out, ckpt = _dirs("landing", "out", "ckpt")
    t0 = dt.datetime(2024, 3, 1, 10, 0)
    # Quotes made up for the test.
    first = [
        _quote(1, "AAA", 1.0, t0, t0 + dt.timedelta(seconds=5)),
        _quote(2, "AAA", 1.5, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1, seconds=5)),
        _quote(3, "BBB", 9.0, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2, seconds=5)),
    ]
    _land(spark, first, QUOTES, landing)
    run_quote_days(spark, landing, out, None, ckpt)
    # Quoted on 1 March but read after a quote of 3 March: more than a day late.
    late = [
        _quote(4, "AAA", 7.0, t0 + dt.timedelta(hours=2), t0 + dt.timedelta(days=2, hours=1)),
        _quote(2, "AAA", 1.5, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1, seconds=5)),
    ]
    _land(spark, late, QUOTES, landing)
    run_quote_days(spark, landing, out, None, ckpt)
    got = _bag(read_quote_days(spark, out, default_state_dir(ckpt)).select("code", "date", "close_rate", "low", "high", "n_late"))
    assert got == [
        ("AAA", dt.date(2024, 3, 1), 1.5, 1.0, 1.5, 1),
        ("BBB", dt.date(2024, 3, 3), 9.0, 9.0, 9.0, 0),
    ]


def test_snapshot_ingest_restart_appends_nothing(spark):
    landing, history, ckpt = _dirs("landing", "history", "ckpt")
    # A made-up feed body.
    body = '{"aaa": {"code": "AAA", "rate": 1.5, "date": "Fri, 1 Mar 2024 10:00:00 GMT", "name": "A"}}'
    rows = [("test://feed", dt.datetime(2024, 3, 1, 10, 5), body)] * 2
    land_snapshots(spark.createDataFrame(rows, SNAPSHOTS), landing)
    ingest_snapshot_files(spark, landing, history, ckpt)
    assert read_rate_history(spark, history).count() == 2
    ingest_snapshot_files(spark, landing, history, ckpt)
    assert read_rate_history(spark, history).count() == 2


def test_small_incident_files_are_parsed_together(spark, tmp_path):
    from fleetfx.streaming.ingest import ingest_incident_files, read_ingest_rejects, read_ingested_incidents
    from fleetfx.streaming.versions import committed_versions

    landing, table, rejects, ckpt = (str(tmp_path / p) for p in ("landing", "table", "rejects", "ckpt"))

    def land(name, n):
        (tmp_path / "landing").mkdir(exist_ok=True)
        # Incident lines made up for the test.
        lines = [f"{i},A,VIN{i},Opel,Corsa,2010,2020-01-02,made up" for i in range(1, n)] + ["too,short"]
        (tmp_path / "landing" / name).write_text("\n".join(lines) + "\n")

    def found(df):
        return sorted((r["file_name"], r["line_no"]) for r in df.collect())

    for k in range(5):
        land(f"f{k}.csv", 40 + k)
    # Files are cut into parts of a few lines.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        for _ in range(2):
            ingest_incident_files(spark, landing, table, rejects, ckpt, max_files_per_trigger=1)
            assert committed_versions(spark, table) == [0]
        land("late.csv", 3)
        ingest_incident_files(spark, landing, table, rejects, ckpt, max_files_per_trigger=1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert committed_versions(spark, table) == [0, 1]
    rows = read_ingested_incidents(spark, table)
    assert found(rows) == sorted([(f"f{k}.csv", i) for k in range(5) for i in range(1, 40 + k)] + [("late.csv", 1), ("late.csv", 2)])
    assert rows.where("incident_id != line_no").count() == 0
    assert found(read_ingest_rejects(spark, rejects)) == sorted([(f"f{k}.csv", 40 + k) for k in range(5)] + [("late.csv", 3)])
