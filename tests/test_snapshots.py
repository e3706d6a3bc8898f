"""Snapshot decoding and typing on a small made-up feed body and on bad bodies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetfx.operators.ranking import top_rates
from fleetfx.schemas import SNAPSHOTS
from fleetfx.sources import snapshots as snap

# A made-up snapshot: an extra field, an integer rate, a one-digit day, a
# trailing space, a non-ASCII name, a quoted rate and a tie.
BODY = (
    '{"aaa": {"code": "AAA", "rate": 1.25, "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "Alpha", "extra": 0.8},'
    ' "bbb": {"code": "BBB", "rate": 1, "date": "Mon, 2 Sep 2024 00:00:01 GMT", "name": "Beta "},'
    ' "ddd": {"code": "DDD", "rate": 591.5, "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "D\\u00e9lta"},'
    ' "ccc": {"code": "CCC", "rate": "591.5", "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "Gamma"}}'
)

EXPECTED = [
    ("aaa", "AAA", 1.25, dt.date(2024, 4, 4), "Alpha"),
    ("bbb", "BBB", 1.0, dt.date(2024, 9, 2), "Beta "),
    ("ccc", "CCC", 591.5, dt.date(2024, 4, 4), "Gamma"),
    ("ddd", "DDD", 591.5, dt.date(2024, 4, 4), "Délta"),
]

T0 = dt.datetime(2024, 9, 2, 8, 0, 0)


def _snapshots(spark, *bodies):
    return spark.createDataFrame([("test://feed", T0, b) for b in bodies], SNAPSHOTS)


def _rates(df):
    return sorted(
        (r.currency, r.code, r.rate, r.date, r.name) for r in df.collect()
    )


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney", "America/Los_Angeles"])
def test_normalize_golden_in_any_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _rates(snap.normalize_rates(_snapshots(spark, BODY))) == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_top_rates_ties_by_code(spark):
    rates = snap.normalize_rates(_snapshots(spark, BODY)).withColumn("quote_id", F.lit(1))
    assert [r.code for r in top_rates(rates, 1).collect()] == ["CCC"]
    assert [r.code for r in top_rates(rates, 3).orderBy("rank").collect()] == ["CCC", "DDD", "AAA"]


def test_numbers_keep_their_text(spark):
    body = '{"x": {"rate": 2.0384417729163000, "inverseRate": 4.905674843685e-05}}'
    row = snap.snapshot_scan(_snapshots(spark, body)).first()
    assert row.fields == {"rate": "2.0384417729163000", "inverseRate": "4.905674843685e-05"}


@pytest.mark.parametrize(
    "body,problem",
    [
        (None, "empty"),
        ("   ", "empty"),
        ("<html>503</html>", "not_json"),
        ('{"a": {"rate": 1}} trailing', "not_json"),
        ('{"a": {"rate": 1}}}', "not_json"),
        ('{"a": {"rate": 1}', "not_json"),
        ("[1, 2]", "not_json"),
    ],
)
def test_bad_bodies_give_no_rows_and_one_problem(spark, body, problem):
    df = _snapshots(spark, body)
    assert snap.normalize_rates(df).count() == 0
    problems = [(r.currency, r.problem) for r in snap.snapshot_problems(df).collect()]
    assert problems == [(None, problem)]


def test_entry_problems_in_order(spark):
    entries = {
        "nor": {"code": "NOR", "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "No rate"},
        "bad": {"code": "BAD", "rate": "n/a", "date": "Fri, 30 Feb 2024 10:00:00 GMT"},
        "zon": {"code": "ZON", "rate": 1.5, "date": "Thu, 4 Apr 2024 22:41:09 +0200", "name": None},
        "nul": {"code": None, "rate": None, "date": "Thu, 4 Apr 2024 22:41:09 UTC", "name": "x"},
    }
    body = json.dumps(entries)[:-1] + ', "nor": {"code": "NOR", "rate": 3, "date": "Thu, 4 Apr 2024 22:41:09 GMT"}}'
    got = sorted((r.currency, r.problem) for r in snap.snapshot_problems(_snapshots(spark, body)).collect())
    assert got == sorted(
        [
            ("nor", "repeated_key"),
            ("nor", "missing_name"),
            ("bad", "bad_rate"),
            ("bad", "bad_date"),
            ("bad", "missing_name"),
            ("zon", "bad_date"),
            ("nul", "bad_rate"),
        ]
    )
    rates = {r.currency: r for r in snap.normalize_rates(_snapshots(spark, body)).collect()}
    assert rates["nor"].rate == 3.0 and rates["nor"].name is None
    assert rates["bad"].rate is None and rates["bad"].date is None
    assert rates["zon"].date is None and rates["zon"].rate == 1.5


def test_empty_object_has_no_rows_and_no_problem(spark):
    df = _snapshots(spark, "{}")
    assert snap.normalize_rates(df).count() == 0
    assert snap.snapshot_problems(df).count() == 0


def test_strict_triples_fail_on_missing_field(spark):
    body = '{"a": {"code": "A", "rate": 1}}'
    with pytest.raises(Exception, match="lacks code, rate or date"):
        snap.quote_triples(_snapshots(spark, body), strict=True).collect()
    assert snap.quote_triples(_snapshots(spark, body), strict=False).count() == 0


@pytest.mark.parametrize(
    "body",
    [
        "<html>503</html>",
        '{"a": {"code": "A", "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "x"}}',
        '{"a": {"code": "A", "rate": "n/a", "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": "x"}}',
        '{"a": {"code": "A", "rate": 1, "date": "Fri, 30 Feb 2024 10:00:00 GMT", "name": "x"}}',
        '{"a": {"code": "A", "rate": 1, "date": "Thu, 4 Apr 2024 22:41:09 GMT"}}',
    ],
)
def test_strict_normalize_fails_on_dirty_input(spark, body):
    with pytest.raises(Exception, match="snapshot (body|entry)"):
        snap.normalize_rates(_snapshots(spark, body), strict=True).collect()


def test_strict_normalize_accepts_clean_input_and_null_name(spark):
    body = '{"a": {"code": null, "rate": 2, "date": "Thu, 4 Apr 2024 22:41:09 GMT", "name": null}}'
    rows = snap.normalize_rates(_snapshots(spark, body, BODY), strict=True).collect()
    assert len(rows) == 5


def test_fields_keep_the_order_of_the_body(spark):
    # A made-up body with more fields than a small hash table keeps in order.
    names = [f"field{i * 7 % 40}" for i in range(40)]
    body = json.dumps({"aaa": {name: None if name == "field0" else name for name in names}})
    fields = snap.snapshot_scan(_snapshots(spark, body)).select(F.map_keys("fields"), F.map_values("fields")).first()
    assert fields[0] == names
    assert fields[1] == [None, *names[1:]]
