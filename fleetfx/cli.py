"""Command line: list the reports or run one and write its result.

    python -m fleetfx list
    python -m fleetfx run accidents_per_vehicle --tables /data/tables --out /data/out/apv
    spark-submit --py-files fleetfx.zip fleetfx/__main__.py run daily_close_rates \
        --tables /data/tables --out /data/out/closes

Reports are the public functions of the plan modules that take
``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetfx.plans import incident_reports, rate_reports, snapshot_reports

PLAN_MODULES = (incident_reports, rate_reports, snapshot_reports)


def reports() -> dict:
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetfx", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports with their first docstring line")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder (overwritten)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    args = parser.parse_args(argv)

    found = reports()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.report not in found:
        print(f"unknown report {args.report!r}; see 'fleetfx list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"fleetfx-{args.report}").getOrCreate()
    found[args.report](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    return 0
