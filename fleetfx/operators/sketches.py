"""Bounded-memory summaries: distinct counts, heavy hitters and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_vins_per_make(incidents: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct VINs per make with mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small sets
    stay in the sketch's exact list mode, so a make with a hundred VINs is
    counted exactly.
    """
    rows = incidents.where(F.col("make").isNotNull() & F.col("vin_number").isNotNull())
    return rows.groupBy("make").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vin_number", lg_k)).cast("bigint").alias("approx_vins")
    )


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts, in one pass.

    The frequent-items sketch behind ``approx_top_k`` never estimates a count
    low, and high by at most 3.5 / ``tracked`` of all rows.  So every value at
    ``share`` or above is reported and nothing below ``share`` less that error
    is.  Null values count as rows but are never reported.
    """
    most = int(2 / share)
    top = F.expr(f"approx_top_k(`{column}`, {most}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = rows.agg(F.count(F.lit(1)).alias("n_rows"), top.alias("top")).select("n_rows", F.inline("top"))
    return found.where(F.col("count") >= F.col("n_rows") * F.lit(share)).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("est_rows")
    )


def stratified_sample(
    rows: DataFrame, stratum, fractions: dict[str, float], default: float, seed: int
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``rows`` is read from files.  A row's draw depends on the seed, its file's
    name and its place there, so any way of splitting the files gives the same
    sample.
    """
    prob = F.lit(default)
    for value, fraction in fractions.items():
        prob = F.when(stratum == F.lit(value), F.lit(fraction)).otherwise(prob)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rows.where(F.pmod(place, F.lit(1 << 40)) < prob * (1 << 40))
