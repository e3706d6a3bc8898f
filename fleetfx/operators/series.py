"""Per-code rate series in quote order (quoted_at, then quote_id).

The head, element n and tail of a series are per-code row numbers with a
small limit, which Spark evaluates as a group limit on both sides of the
shuffle; a series is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _asc():
    return [F.asc("quoted_at"), F.asc("quote_id")]


def _desc():
    return [F.desc("quoted_at"), F.desc("quote_id")]


def _head(quotes: DataFrame, order, n: int) -> DataFrame:
    w = Window.partitionBy("code").orderBy(*order)
    return quotes.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)


def rate_series(quotes: DataFrame, n: int = 5) -> DataFrame:
    """code, n_quotes (full count) and the first ``n`` (quoted_at, quote_id, rate) in order."""
    counts = quotes.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("n_quotes"))
    head = (
        _head(quotes.select("code", "quoted_at", "quote_id", "rate"), _asc(), n)
        .groupBy("code")
        .agg(
            F.sort_array(F.collect_list(F.struct("_pos", "quoted_at", "quote_id", "rate"))).alias("s")
        )
        .select(
            "code",
            F.transform(
                "s",
                lambda e: F.struct(
                    e["quoted_at"].alias("quoted_at"),
                    e["quote_id"].alias("quote_id"),
                    e["rate"].alias("rate"),
                ),
            ).alias("series"),
        )
    )
    return counts.join(head, counts["code"].eqNullSafe(head["code"])).select(
        counts["code"], "n_quotes", "series"
    )


def series_nth(quotes: DataFrame, n: int = 1) -> DataFrame:
    """Per code, the quote at zero-based position ``n`` of its series (nulls when shorter)."""
    nth = (
        _head(quotes.select("code", "quoted_at", "quote_id", "rate"), _asc(), n + 1)
        .groupBy("code")
        .agg(F.max_by(F.struct("quote_id", "rate"), "_pos").alias("e"), F.max("_pos").alias("len"))
    )
    present = F.col("len") == n + 1
    return nth.select(
        "code",
        F.when(present, F.col("e.quote_id")).alias("nth_quote_id"),
        F.when(present, F.col("e.rate")).alias("nth_rate"),
    )


def series_tail(quotes: DataFrame, k: int = 2) -> DataFrame:
    """Per code, the rates of the last ``k`` quotes in series order."""
    tail = _head(quotes.select("code", "quoted_at", "quote_id", "rate"), _desc(), k)
    return tail.groupBy("code").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col("rate"))), asc=False),
            lambda e: e["rate"],
        ).alias("tail")
    )
