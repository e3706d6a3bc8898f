"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import assert_same_bag, duckdb_rows, spark_rows
from fleetfx.plans import incident_reports, rate_reports, snapshot_reports
from fleetfx.plans.reference_sql import reference_sql, reference_sql_names

MODULES = [incident_reports, rate_reports, snapshot_reports]


def report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def table_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, tables):
    df = report(name)(spark, tables)
    expected = duckdb_rows(tables, reference_sql(name), df.columns)
    assert_same_bag(spark_rows(df), expected)
