"""A keyed rate history kept as parquet, merged idempotently.

The history key is (source, fetched_at, currency).  When a key arrives with
different values, the row whose (code, rate, date, name) is greatest wins,
comparing in that order with nulls smallest, so the result of a merge does
not depend on batch order and re-merging a batch changes nothing.

The history is partitioned by the UTC day of ``fetched_at``.  A merge reads
only the days its batch touches, resolves keys there, checkpoints the result
to the cluster's checkpoint folder and overwrites exactly those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.schemas import NORMALIZED_RATES
from fleetfx.session import path_exists

KEY = ["source", "fetched_at", "currency"]
VALUES = ["code", "rate", "date", "name"]
DAY = "fetched_day"


def _fetched_day():
    return F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int")


def resolve_keys(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest (code, rate, date, name) among its rows."""
    best = F.max(F.struct(*VALUES)).alias("v")
    return rows.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUES])


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    cols = [f.name for f in NORMALIZED_RATES.fields]
    if not path_exists(spark, history_dir):
        return spark.createDataFrame([], NORMALIZED_RATES)
    return spark.read.parquet(history_dir).select(*cols)


def merge_into_history(batch: DataFrame, history_dir: str) -> None:
    """Insert new keys and update existing ones; a rerun of the same batch changes nothing."""
    spark = batch.sparkSession
    incoming = batch.select(*KEY, *VALUES).withColumn(DAY, _fetched_day())
    if path_exists(spark, history_dir):
        # One value for each day of the batch, so that only their folders are read.
        days = [r[0] for r in incoming.select(DAY).distinct().collect()]
        touched = F.col(DAY).isin([d for d in days if d is not None])
        current = spark.read.parquet(history_dir).where(touched | F.col(DAY).isNull() if None in days else touched)
        rows = current.select(*KEY, *VALUES).unionByName(incoming.drop(DAY))
    else:
        rows = incoming.drop(DAY)
    merged = resolve_keys(rows).withColumn(DAY, _fetched_day())
    # The merge reads the days it overwrites; the checkpoint cuts that lineage
    # so the overwrite never reads files it is replacing.
    merged = merged.checkpoint(eager=True)
    (
        merged.repartition(DAY, F.pmod(F.xxhash64(*KEY), F.lit(8)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(history_dir)
    )
