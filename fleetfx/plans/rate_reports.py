"""Rate reports over ``rate_quotes``, ``currencies`` and ``feed_endpoints``.

Each function takes ``(spark, tables_dir)`` and returns the report as a
DataFrame.  Parameters that the reports fix (top-n sizes, the EWMA factor,
the staleness window) are keyword arguments with those defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.operators import feeds, quotes as q, ranking, series, smoothing
from fleetfx.operators.serialize import rows_as_json
from fleetfx.sources.tables import read_table


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_quotes")


def _currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "currencies")


def top_rates(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest rates of the quote history with all columns, ranked."""
    return ranking.top_rates(_quotes(spark, tables_dir), n)


def top_rate_names(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top rates as rank, rate and currency name."""
    return ranking.top_rate_names(_quotes(spark, tables_dir), n)


def top_rates_map(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top rates as one code-to-rate map."""
    return ranking.top_rates_map(_quotes(spark, tables_dir), n)


def top_rows_by(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` greatest quote rows comparing whole rows."""
    return ranking.top_rows_by(_quotes(spark, tables_dir), n)


def top_rates_per_code(spark: SparkSession, tables_dir: str, n: int = 11) -> DataFrame:
    """Each code's ``n`` highest rates, numbered per code."""
    return ranking.top_rates_per_code(_quotes(spark, tables_dir), n)


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest quote date, a repeatable representative date."""
    return ranking.earliest_date(_quotes(spark, tables_dir))


def latest_rate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent quote date."""
    return ranking.latest_date(_quotes(spark, tables_dir))


def distinct_rate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct quote dates."""
    return ranking.distinct_dates(_quotes(spark, tables_dir))


def rate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows of the quote history."""
    return ranking.row_count(_quotes(spark, tables_dir))


def rate_series(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each code's first ``n`` quotes in quote order and its full quote count."""
    return series.rate_series(_quotes(spark, tables_dir), n)


def series_nth(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Each code's quote at zero-based position ``n`` of its series."""
    return series.series_nth(_quotes(spark, tables_dir), n)


def series_tail(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The rates of each code's last ``k`` quotes."""
    return series.series_tail(_quotes(spark, tables_dir), k)


def weekly_close_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of every code on the last seven quote dates."""
    return q.weekly_close_rates(_quotes(spark, tables_dir))


def weekly_top_currencies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Codes ranked by their latest close over the last week."""
    return q.weekly_top_currencies(_quotes(spark, tables_dir), n)


def biggest_intraday_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the code whose rate moved most within the day, in units per dollar."""
    return q.biggest_intraday_move(_quotes(spark, tables_dir))


def biggest_intraday_move_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the code whose rate moved most relative to its low."""
    return q.biggest_intraday_move(_quotes(spark, tables_dir), relative=True)


def daily_close_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closing rate of every code on every date."""
    return q.daily_closes(_quotes(spark, tables_dir))


def daily_ohlc_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and distinct quotes per code and day."""
    return q.daily_ohlc(_quotes(spark, tables_dir))


def cross_rates(spark: SparkSession, tables_dir: str, base_code: str | None = None) -> DataFrame:
    """Cross rates against ``base_code``; by default the listed currency with the smallest numeric code."""
    quotes = _quotes(spark, tables_dir)
    base = F.lit(base_code) if base_code is not None else _default_base_code(spark, tables_dir)
    return q.cross_rates(quotes, base)


def _default_base_code(spark: SparkSession, tables_dir: str):
    """Scalar subquery: the listed code with the smallest numeric code (ties by code)."""
    currencies = _currencies(spark, tables_dir)
    return currencies.orderBy("numeric_code", "code").select("code").limit(1).scalar()


def close_change_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each close against the code's previous quoted day."""
    return q.close_change_day_over_day(_quotes(spark, tables_dir))


def currency_volatility_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volatility: sample deviation of daily log changes of the close."""
    return q.currency_volatility_monthly(_quotes(spark, tables_dir))


def stale_currencies(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Listed currencies without a usable quote in the last ``days`` dates."""
    return q.stale_currencies(_currencies(spark, tables_dir), _quotes(spark, tables_dir), days)


def quote_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quote_id: redelivered copies removed."""
    return q.quote_dedup(_quotes(spark, tables_dir))


def missing_quote_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed codes and dates within the history's span without a usable quote."""
    return q.missing_quote_days(_currencies(spark, tables_dir), _quotes(spark, tables_dir))


def feed_source_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and days whose closes differ between feed sources."""
    return q.feed_source_disagreement(_quotes(spark, tables_dir))


def unknown_currency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted codes that do not match the reference list exactly."""
    return q.unknown_currency_codes(_quotes(spark, tables_dir), _currencies(spark, tables_dir))


def peg_deviation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ratio of pegged currencies to their anchors, flagging moves."""
    return q.peg_deviation_check(_currencies(spark, tables_dir), _quotes(spark, tables_dir))


def late_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late quotes and the worst delay per code and day."""
    return q.late_quote_report(_quotes(spark, tables_dir))


def quote_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 99th-percentile delivery delay per source."""
    return feeds.quote_latency_percentiles(_quotes(spark, tables_dir))


def invalid_rate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, NaN and non-positive rates per source and currency."""
    return q.invalid_rate_counts(_quotes(spark, tables_dir))


def rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each code's rates."""
    return q.rate_quantiles_approx(_quotes(spark, tables_dir))


def close_rate_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted moving average of each code's daily closes."""
    return smoothing.close_rate_ewma(_quotes(spark, tables_dir), alpha)


def rate_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's daily quotes after repeated three-sigma clipping."""
    return smoothing.rate_outlier_filter(_quotes(spark, tables_dir))


def rate_forecast_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's next-day close from a line through its last thirty closes."""
    return smoothing.rate_forecast_next_close(_quotes(spark, tables_dir))


def rates_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote row as one JSON text."""
    return rows_as_json(_quotes(spark, tables_dir), key="quote_id", numeric=["rate"])


def code_rate_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote row as a one-entry code-to-rate map."""
    quotes = _quotes(spark, tables_dir)
    return quotes.select(
        "quote_id",
        F.when(F.col("code").isNotNull(), F.create_map("code", "rate")).alias("code_rate"),
    )


def quote_feed_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and date, the share of quotes delivered more than an hour late."""
    return feeds.feed_lag_daily(_quotes(spark, tables_dir))


def quote_gap_runs(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates without a usable quote, per listed code."""
    return q.quote_gap_runs(_currencies(spark, tables_dir), _quotes(spark, tables_dir), min_days)


def currency_correlations(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Correlation of daily rate changes for every pair of listed currencies."""
    return q.currency_correlations(_currencies(spark, tables_dir), _quotes(spark, tables_dir), min_days)
