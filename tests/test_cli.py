"""The command line lists the reports and runs one into a folder."""

import tempfile

from fleetfx import cli


def test_lists_every_report(capsys):
    assert cli.main(["list"]) == 0
    names = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert "accidents_per_vehicle" in names and "daily_close_rates" in names


def test_runs_a_report(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    assert cli.main(["run", "accidents_by_make_year", "--tables", tables_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_report_is_an_error():
    assert cli.main(["run", "no_such_report", "--tables", "/nowhere", "--out", "/nowhere"]) == 2
