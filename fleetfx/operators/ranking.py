"""Rankings over the quote history: global top-n, per-code top-n and whole-row top-n.

Every ranking has a total order, so results are repeatable: rate descending
with NaN first (Spark orders NaN above every number) and nulls last, then
code, date and quote_id ascending with nulls last.  A global top-n plans as
``TakeOrderedAndProject`` (a bounded heap per task, no full sort), and a
per-group top-n as a window with a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.schemas import QUOTE_COLUMNS


def rate_order() -> list[Column]:
    return [
        F.desc_nulls_last("rate"),
        F.asc_nulls_last("code"),
        F.asc_nulls_last("date"),
        F.asc_nulls_last("quote_id"),
    ]


def _ranked(top: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Number an already limited frame 1..n in ``order`` (it holds at most n rows)."""
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *top.columns)


def top_rates(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest rates with all columns, ranked 1..n; repeats kept."""
    order = rate_order()
    return _ranked(quotes.orderBy(*order).limit(n), order)


def top_rate_names(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The same rows as :func:`top_rates`, as rank, rate and name."""
    return top_rates(quotes, n).select("rank", "rate", "name")


def top_rates_map(quotes: DataFrame, n: int = 10) -> DataFrame:
    """One row: a map from code to rate over the top ``n`` rows.

    Rows with a null code are dropped; a repeated code keeps its lowest rate
    among the top rows (NaN counts as highest).
    """
    top = top_rates(quotes, n).where(F.col("code").isNotNull())
    per_code = top.groupBy("code").agg(F.min("rate").alias("rate"))
    return per_code.agg(
        F.map_from_entries(F.collect_list(F.struct("code", "rate"))).alias("top_rates")
    )


def top_rows_by(quotes: DataFrame, n: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The ``n`` greatest rows comparing ``keys`` (default: all columns in table order).

    Nulls are smallest and NaN is greatest, so descending order puts nulls last.
    """
    keys = keys or list(quotes.columns)
    order = [F.desc_nulls_last(k) for k in keys]
    return _ranked(quotes.orderBy(*order).limit(n), order)


def top_rates_per_code(quotes: DataFrame, n: int = 11) -> DataFrame:
    """Each code's ``n`` highest rates with all columns, numbered ``row`` 1..n per code."""
    w = Window.partitionBy("code").orderBy(
        F.desc_nulls_last("rate"), F.asc_nulls_last("date"), F.asc_nulls_last("quote_id")
    )
    ranked = quotes.withColumn("row", F.row_number().over(w)).where(F.col("row") <= n)
    return ranked.select("row", *QUOTE_COLUMNS)


def earliest_date(quotes: DataFrame) -> DataFrame:
    """One row: the smallest non-null date (null when there is none)."""
    return quotes.agg(F.min("date").alias("date"))


def latest_date(quotes: DataFrame) -> DataFrame:
    """One row: the largest non-null date (null when there is none)."""
    return quotes.agg(F.max("date").alias("date"))


def distinct_dates(quotes: DataFrame) -> DataFrame:
    return quotes.select("date").distinct()


def row_count(quotes: DataFrame) -> DataFrame:
    return quotes.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def top_rows_per_group(
    rows: DataFrame, group: list[str], order: list[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
