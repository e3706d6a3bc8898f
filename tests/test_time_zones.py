"""Reports that touch timestamps give the same rows in any session time zone."""

import pytest

from fleetfx.plans import rate_reports as rr
from fleetfx.plans import snapshot_reports as sr

REPORTS = [
    rr.late_quote_report,
    rr.quote_latency_percentiles,
    rr.daily_close_rates,
    rr.weekly_close_rates,
    rr.quote_feed_lag_daily,
    sr.rates_normalize,
    sr.top_ten_rates_job,
    sr.feed_endpoint_health,
]


def rows_in_zone(spark, report, tables_dir, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = report(spark, tables_dir)
        # Timestamps are compared as instants.
        cols = [
            f"unix_micros({c}) AS {c}" if t == "timestamp" else c for c, t in df.dtypes
        ]
        return sorted((tuple(r) for r in df.selectExpr(*cols).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_rows_in_sydney_and_los_angeles(spark, tables_dir, report):
    assert rows_in_zone(spark, report, tables_dir, "Australia/Sydney") == rows_in_zone(
        spark, report, tables_dir, "America/Los_Angeles"
    )
