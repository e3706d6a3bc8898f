"""Splitting groups of any size into pairs of tiles that fit a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(rows: DataFrame, group: str, item: str, weight: str, most: int) -> DataFrame:
    """Add ``_tile``: rows of a group that share one have about ``2 * most`` of ``weight`` at most.

    A group of up to ``most`` is one tile.  A larger one is dealt to tiles by
    a hash of ``item``, and every row goes to each pair of tiles with its own,
    so that any two rows of the group meet.
    """
    totals = rows.groupBy(F.col(group).alias("_g")).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    dealt = rows.join(totals, F.col(group) == F.col("_g")).withColumn("_own", F.when(F.col("_parts") > 1, own).otherwise(0))
    others = F.when(F.col("_parts") > 1, F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda x: x != F.col("_own")))
    paired = dealt.withColumn("_other", F.explode(F.coalesce(others, F.array(F.lit(0)))))
    tile = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return paired.select(*rows.columns, tile.alias("_tile"))
