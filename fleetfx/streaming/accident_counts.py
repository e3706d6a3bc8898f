"""Make-year accident counts kept current while incident records stream in.

State is kept per vehicle (VIN as written, null VINs as one key): the donor
so far (smallest incident_id among records with make and year, ties by make
then year) and the accident count.  Each batch is merged into it by one
aggregation, and the label table (one row per make-year label) is computed
from the merged state, so a donor arriving after the accidents moves them to
the corrected label.  A placeholder VIN with a large share of all rows is
reduced where its records are read.

State and label table are written as a new version per batch id; a replayed
batch recomputes its versions from the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfx.operators.incidents import VIN, donor_candidate, is_accident, make_year_label, usable_donor
from fleetfx.schemas import INCIDENTS
from fleetfx.streaming.versions import latest_version, version_path

STATE_SCHEMA = "vin_number string, donor struct<incident_id:bigint,make:string,year:int>, n_accidents bigint"
TABLE_SCHEMA = "make_year string, accident_count bigint"


def _merge_batch(table_dir: str, state_dir: str):
    def merge(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        arrived = rows.select(
            VIN,
            F.when(donor_candidate(), F.struct("incident_id", "make", "year")).alias("donor"),
            F.when(is_accident(), 1).otherwise(0).cast("bigint").alias("n_accidents"),
        )
        previous = latest_version(spark, state_dir, STATE_SCHEMA, before=batch_id)
        merged = previous.unionByName(arrived).groupBy(VIN).agg(
            F.min("donor").alias("donor"), F.sum("n_accidents").alias("n_accidents")
        )
        merged.write.mode("overwrite").parquet(version_path(state_dir, batch_id))
        vehicles = spark.read.schema(STATE_SCHEMA).parquet(version_path(state_dir, batch_id))
        table = (
            vehicles.where(usable_donor(F.col("donor")) & (F.col("n_accidents") > 0))
            .groupBy(make_year_label(F.col("donor.make"), F.col("donor.year")).alias("make_year"))
            .agg(F.sum("n_accidents").alias("accident_count"))
        )
        table.write.mode("overwrite").parquet(version_path(table_dir, batch_id))

    return merge


def run_accident_counts(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed incident files (parquet) into the make-year count table.

    The vehicle state lives in ``<checkpoint_dir>/vehicle_state``, so that
    progress and state are kept and moved together.
    """
    reader = spark.readStream.schema(INCIDENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(landing_dir).select(
        "vin_number", "incident_id", "incident_type", "make", "year"
    )
    writer = (
        rows.writeStream.foreachBatch(_merge_batch(table_dir, f"{checkpoint_dir.rstrip('/')}/vehicle_state"))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_accident_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed version of the make-year count table."""
    return latest_version(spark, table_dir, TABLE_SCHEMA)
