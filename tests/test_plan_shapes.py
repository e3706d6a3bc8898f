"""Physical-plan properties that keep the reports cheap at scale."""

import re

import pytest

from fleetfx.plans import incident_reports as ir
from fleetfx.plans import rate_reports as rr
from fleetfx.plans import snapshot_reports as sr

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def main_exchanges(text: str) -> int:
    """Shuffle exchanges outside scalar subqueries."""
    lines = [ln for ln in text.splitlines() if ":" not in ln.split("+-")[0]]
    return sum(1 for ln in lines if re.search(r"Exchange hashpartitioning|Exchange rangepartitioning", ln))


def test_flagship_report_has_one_shuffle(spark, tables_dir):
    assert main_exchanges(plan(ir.accidents_per_vehicle(spark, tables_dir))) == 1


def test_repair_matching_has_one_shuffle(spark, tables_dir):
    assert main_exchanges(plan(ir.repair_after_accident(spark, tables_dir))) == 1


def test_top_rates_is_a_bounded_top_k(spark, tables_dir):
    text = plan(rr.top_rates(spark, tables_dir))
    assert "TakeOrderedAndProject" in text
    assert "Exchange rangepartitioning" not in text


@pytest.mark.parametrize("report", [rr.rate_series, rr.series_nth, rr.series_tail, rr.top_rates_per_code])
def test_per_code_heads_limit_before_the_shuffle(spark, tables_dir, report):
    text = plan(report(spark, tables_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_weekly_closes_filter_reaches_the_scan(spark, tables_dir):
    text = plan(rr.weekly_close_rates(spark, tables_dir))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "quoted_at" in ln][0]
    assert "date_sub(Subquery" in scan and "ReadSchema: struct<code:string,rate:double,date:date,quoted_at:timestamp,quote_id:bigint>" in scan


@pytest.mark.parametrize(
    "report",
    [
        ir.accidents_per_vehicle, ir.propagate_make_year, ir.vehicle_incident_timeline,
        ir.repair_after_accident, ir.incidents_csv_scan, rr.daily_close_rates,
        rr.quote_latency_percentiles, rr.rate_outlier_filter, rr.missing_quote_days,
    ],
)
def test_no_python_in_jvm_reports(spark, tables_dir, report):
    text = plan(report(spark, tables_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_snapshot_bodies_decoded_once(spark, tables_dir):
    text = plan(sr.rates_normalize(spark, tables_dir))
    assert text.count("BatchEvalPython") == 1
    # Arrow batches hold thousands of bodies, which don't fit a worker's memory once decoded.
    assert "ArrowEvalPython" not in text


def test_csv_tokenizer_runs_once(spark, tables_dir):
    from fleetfx.sources import incident_csv

    lines = spark.read.parquet(f"{tables_dir}/incident_csv.parquet")
    for build in (incident_csv.parse_incident_lines, incident_csv.incident_line_rejects):
        assert plan(build(lines)).count("regexp_extract_all") == 1


def test_shard_tree_is_joined_without_python(spark):
    from fleetfx.llm import sharding

    node = {"node": 0, "dimension": 1, "low": 0, "log_width": 62, "cut": 5, "upper": 1}
    rows = spark.range(2).selectExpr("id _source", "0L _lang", "0L _size", "0L _id", "id _tie", "0 _node")
    joined = sharding._with_nodes(rows, [node])
    assert "ExistingRDD" not in plan(joined)
    assert [r["_cut"] for r in joined.collect()] == [5, 5]
