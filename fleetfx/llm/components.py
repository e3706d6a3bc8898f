"""Connected components of an edge table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfx.llm.scratch import Scratch


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (u, v): hang neighbours on the smallest node around ``u``.

    The large step moves the neighbours above ``u``, the small step ``u``
    itself and the neighbours below it.
    """
    if larger:
        around = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
    joined = around.join(least, F.col("u") == F.col("c"))
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select(F.col("c").alias("u"), F.col("m").alias("v"))
        )
    return moved.where("u <> v").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has two long columns ``u`` and ``v``; repeated edges, loops and
    both directions are fine, an empty table gives an empty result.  Large
    and small star steps alternate until nothing moves.  Every round is
    written to the shared folder, so a lost executor repeats one round at most.
    """
    now = scratch.save(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = tuple(mark)
        after = scratch.save(_stars(_stars(now, True), False))
        scratch.drop(now)
        now = after
