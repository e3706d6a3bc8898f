"""Every report in the plan modules runs on the smallest tables and keeps a stable schema."""

import inspect

import pytest

from fleetfx.plans import incident_reports, rate_reports, snapshot_reports

NETWORK = {"rates_feed_fetch"}


def reports():
    for module in (incident_reports, rate_reports, snapshot_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in NETWORK:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("report", list(reports()))
def test_report_runs(spark, tables_dir, report):
    df = report(spark, tables_dir)
    schema = df.schema
    df.collect()
    assert report(spark, tables_dir).schema == schema
