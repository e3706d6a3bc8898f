"""The latest quote before an event, for currencies with any number of quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_positive_rate(rate: str = "rate") -> Column:
    """Whether a rate can be divided by: above zero and finite."""
    return (F.col(rate) > 0) & (F.col(rate) < float("inf"))


def greatest_before(rows: DataFrame, key: str, span: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows of the same ``key`` that come before each row.

    Nulls in ``value`` are ignored.  ``span`` is a column that never falls while
    rows advance in ``order``; it cuts a busy key into parts.  Each part is
    scanned by itself and starts with the greatest value of the parts before
    it, taken from a table of one row per key and span.
    """
    per_span = rows.groupBy(key, span).agg(F.max(value).alias("_greatest"))
    earlier = Window.partitionBy(key).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_span.select(F.col(key).alias("_key"), F.col(span).alias("_of"), F.max("_greatest").over(earlier).alias("_start"))
    within = Window.partitionBy(key, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_before", F.max(value).over(within))
    joined = scanned.join(starts, (F.col(key) == F.col("_key")) & (F.col(span) == F.col("_of")), "left")
    return joined.select(*rows.columns, F.greatest("_before", "_start").alias(name))


def payments_to_usd(payments: DataFrame, quotes: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Payments in dollars at the rate in force when each was made.

    ``payments`` has ``paid_at``, ``currency`` and ``amount``; its columns are
    kept and ``rate``, ``rate_quoted_at`` and ``amount_usd`` are added.  The rate
    is that of the currency's last quote by quoted_at, then quote_id, up to and
    including ``paid_at``; quotes whose rate isn't positive and finite don't
    count.  Payments without such a quote, currency or time stay, with nulls.
    """
    rates = quotes.where(F.col("currency").isNotNull() & is_positive_rate()).select(
        "currency", F.col("quoted_at").alias("_at"), F.struct("quoted_at", "quote_id", "rate").alias("_quote")
    )
    rows = payments.withColumn("_at", F.col("paid_at")).unionByName(rates, allowMissingColumns=True)
    rows = rows.withColumn("_span", F.floor(F.unix_micros("_at") / (span_minutes * 60_000_000)))
    # A quote of the same instant is in force already, so quotes come first.
    order = [F.col("_at"), F.col("_quote").isNull()]
    found = greatest_before(rows, "currency", "_span", order, "_quote", "_last").where(F.col("_quote").isNull())
    return found.select(
        *payments.columns,
        F.col("_last.rate").alias("rate"),
        F.col("_last.quoted_at").alias("rate_quoted_at"),
        (F.col("amount") / F.col("_last.rate")).alias("amount_usd"),
    )
