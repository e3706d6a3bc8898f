"""Joining a value to many rows when one key may hold a large part of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than one of this many rows are joined without a shuffle; there are fewer of them than this.
SHARES = 1000


def attach(rows: DataFrame, values: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``values``, which has one row for each ``key``.

    ``count`` is a column of ``values`` with the number of rows that have the
    key, ``total`` at least their sum.  Keys with a large share of all rows go to
    every task, the others through a shuffle.  The key is binary; rows without
    one get nulls.  The result has the columns of ``rows`` and those of ``values``
    but for ``count``.
    """
    columns = [c for c in values.columns if c not in (key, count)]
    is_hot = F.col(count) * SHARES > total
    hot = values.where(is_hot).select(F.col(key).alias("_hot"), F.struct(*columns).alias("_often"))
    cold = values.where(~is_hot).select(F.col(key).alias("_cold"), F.struct(*columns).alias("_seldom"))
    first = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    # Rows that are served already, or have no key, get one of their own, so they spread over all tasks.
    own = F.encode(F.monotonically_increasing_id().cast("string"), "utf-8")
    first = first.withColumn("_rest", F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(own))
    joined = first.join(cold, F.col("_rest") == F.col("_cold"), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_often.{c}", f"_seldom.{c}").alias(c) for c in columns])
