"""Gapless ranks over tables of any size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.llm.scratch import Scratch


def with_rank(df: DataFrame, groups: list[str], order: list[str], name: str, scratch: Scratch) -> DataFrame:
    """Add ``name``: the row's position (long, from 0) in ``order`` within ``groups``.

    Rows are range-partitioned by group and order, so a group of any size
    spreads over tasks.  Each range numbers its own rows; the rows of a group
    in earlier ranges are added from a table with one row per range and group.
    ``order`` should tell all rows apart; rows that tie on all of it get
    distinct positions in no defined order.
    """
    ranged = scratch.save(
        df.repartitionByRange(*[F.col(c) for c in groups + order]).withColumn("_range", F.spark_partition_id())
    )
    per_range = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select("_range", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    right = starts.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)], "_start")
    own = Window.partitionBy("_range", *groups).orderBy(*order)
    numbered = ranged.withColumn("_own", F.row_number().over(own) - F.lit(1))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(groups):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return numbered.join(right, same).select(*df.columns, (F.col("_start") + F.col("_own")).cast("long").alias(name))
