"""Reports over raw JSON rate snapshots (``rate_snapshots``) and feed endpoints.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfx.functions.feed_text import feed_date, iso_date_text, rate_as_decimal, rate_as_double
from fleetfx.operators import feeds
from fleetfx.operators.rate_table import daily_rate_table
from fleetfx.sources import snapshots as snap
from fleetfx.sources.feed_fetch import fetch_feeds
from fleetfx.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_snapshots")


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot bodies decoded to one row per currency entry, every field as text."""
    return snap.snapshot_scan(_snapshots(spark, tables_dir))


def rates_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed rate table from raw snapshots, dirty values null."""
    return snap.normalize_rates(_snapshots(spark, tables_dir))


def quote_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's code, rate text and date text, for entries that have all three."""
    return snap.quote_triples(_snapshots(spark, tables_dir), strict=False)


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem the strict rate rules find in the raw snapshots."""
    return snap.snapshot_problems(_snapshots(spark, tables_dir))


def quote_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's code, rate, date and name fields, whichever exist."""
    return snap.quote_fields(_snapshots(spark, tables_dir))


def snapshot_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per currency per snapshot, the rate fields as text columns."""
    return snap.snapshot_flatten(_snapshots(spark, tables_dir))


def quote_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's feed date text and the calendar date written in it."""
    entries = snap.snapshot_entries(_snapshots(spark, tables_dir))
    text = snap.field("date")
    return entries.select("currency", text.alias("date_text"), feed_date(text).alias("date"))


def quote_dates_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's feed date as yyyy-MM-dd text."""
    entries = snap.snapshot_entries(_snapshots(spark, tables_dir))
    text = snap.field("date")
    return entries.select(
        "currency", text.alias("date_text"), iso_date_text(feed_date(text)).alias("date_iso")
    )


def rates_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's rate text and its value as a double."""
    entries = snap.snapshot_entries(_snapshots(spark, tables_dir))
    text = snap.field("rate")
    return entries.select("currency", text.alias("rate_text"), rate_as_double(text).alias("rate"))


def rates_as_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's rate text as an exact decimal(28,14)."""
    entries = snap.snapshot_entries(_snapshots(spark, tables_dir))
    text = snap.field("rate")
    return entries.select(
        "currency", text.alias("rate_text"), rate_as_decimal(text).alias("rate_dec")
    )


def rates_recast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the untyped (code, rate text, date text) rows of every snapshot entry."""
    triples = snap.quote_triples(_snapshots(spark, tables_dir), strict=False)
    return recast_rates(triples)


def recast_rates(triples: DataFrame) -> DataFrame:
    """Typed columns from an untyped flat quote table of code, rate text and date text."""
    return triples.select(
        "currency",
        "code",
        rate_as_double(F.col("rate_text")).alias("rate"),
        feed_date(F.col("date_text")).alias("date"),
    )


def code_rate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and typed rate of every decoded entry."""
    return snap.normalize_rates(_snapshots(spark, tables_dir)).select("code", "rate")


def snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot bodies stored more than once, by SHA-256."""
    return feeds.snapshot_duplicates(_snapshots(spark, tables_dir))


def feed_endpoint_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed endpoint: snapshots, unusable bodies, last answer and last good answer."""
    endpoints = read_table(spark, tables_dir, "feed_endpoints")
    return feeds.feed_endpoint_health(endpoints, _snapshots(spark, tables_dir))


def top_rates_per_snapshot(rates: DataFrame, n: int = 10) -> DataFrame:
    """Per snapshot (source, fetched_at): the ``n`` highest rates and the snapshot's date.

    Identical rows of one snapshot count once.  The snapshot date is the
    earliest date among all its rows; it is computed in the same window
    partition as the ranking, so both share one shuffle.
    """
    snap_key = ["source", "fetched_at"]
    # Hashing on the snapshot key once serves the removal of identical rows
    # and both windows.
    rows = rates.repartition(*snap_key).distinct()
    order = [
        F.desc_nulls_last("rate"),
        F.asc_nulls_last("code"),
        F.asc_nulls_last("date"),
        F.asc_nulls_last("currency"),
    ]
    ranked = rows.select(
        *rows.columns,
        F.row_number().over(Window.partitionBy(*snap_key).orderBy(*order)).alias("rank"),
        F.min("date").over(Window.partitionBy(*snap_key)).alias("snapshot_date"),
    )
    return ranked.where(F.col("rank") <= n).select(
        "source", "fetched_at", "rank", "currency", "code", "rate", "date", "name", "snapshot_date"
    )


def top_ten_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched snapshot: the ten highest rates, the snapshot date, names with rates."""
    return top_rates_per_snapshot(snap.normalize_rates(_snapshots(spark, tables_dir)), 10)


def rates_feed_fetch(spark: SparkSession, tables_dir: str, timeout: float = 5.0) -> DataFrame:
    """Fetch every configured feed URL once on the executors; one raw snapshot row each."""
    endpoints = read_table(spark, tables_dir, "feed_endpoints").select("url", "active").distinct()
    return fetch_feeds(endpoints, timeout=timeout, active_only=False)


def rate_snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, listed currencies missing from the body."""
    currencies = read_table(spark, tables_dir, "currencies")
    return feeds.snapshot_coverage(_snapshots(spark, tables_dir), currencies)


def daily_rate_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed currency's rate on every date, from quotes, else snapshots, else carried over."""
    currencies, quotes = (read_table(spark, tables_dir, t) for t in ("currencies", "rate_quotes"))
    return daily_rate_table(currencies, quotes, snap.normalize_rates(_snapshots(spark, tables_dir)))
