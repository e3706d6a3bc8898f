"""Daily close and intraday range maintained from the quote stream.

Quotes are read in arrival order: files in landing order, and within the
stream by (received_at, quote_id).  A quote is *late* when some quote read
before it has a ``quoted_at`` more than ``lateness`` after its own; late
quotes are ignored for the close and the range but counted.

Per micro-batch, inside ``foreachBatch``:

1. The batch is cut into spans of arrival time.  Each span's maximum
   ``quoted_at`` and an exclusive running maximum over the spans (a table of
   one row per span) give every quote the maximum over everything read
   before it, together with the maximum carried from earlier batches: an
   exact, distributed prefix scan.
2. On-time usable quotes update the open days' state (close, low, high);
   late usable quotes add to the days' late counts.
3. A day is finished once the running maximum minus ``lateness`` has passed
   its end: no on-time quote can still arrive for it.  Finished days are
   appended to the output table and leave the state, which is therefore
   bounded by event time.  Late quotes for days already appended are
   appended as count-only rows.

Redelivered quotes are removed upstream by streaming deduplication on
quote_id, so a repeat never changes a close or a count.  All state versions
are written per batch id, which makes a replayed batch recompute the same
output from the same previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfx.schemas import QUOTES
from fleetfx.streaming.versions import all_versions, latest_version, version_path

OPEN_COLUMNS = ["code", "date", "close", "low", "high", "n_late"]
CLOSE_TYPE = "struct<quoted_at:timestamp,quote_id:bigint,rate:double>"
OPEN_SCHEMA = f"code string, date date, close {CLOSE_TYPE}, low double, high double, n_late bigint"
OUTPUT_SCHEMA = "code string, date date, close_rate double, low double, high double, n_late bigint"


def _with_prefix_max(rows: DataFrame, carried_max, ranges: int) -> DataFrame:
    """Add ``seen_max``: the greatest quoted_at of all quotes read before each row.

    Rows are cut into ``ranges`` equal spans of received_at (a column, so one
    hash exchange on it serves both the per-range maximum and the running
    window inside each range); the spans are ordered like the stream.
    """
    micros = F.unix_micros("received_at")
    lo = rows.select(F.min(micros)).scalar()
    hi = rows.select(F.max(micros)).scalar()
    span = F.width_bucket(micros, lo, hi + F.lit(1), F.lit(ranges))
    ordered = rows.withColumn("_range", span).repartition("_range")
    per_range = ordered.groupBy("_range").agg(F.max("quoted_at").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))
    within = Window.partitionBy("_range").orderBy("received_at", "quote_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = ordered.withColumn("_before_row", F.max("quoted_at").over(within)).join(
        F.broadcast(offsets), "_range"
    )
    seen = F.greatest(F.col("_before_row"), F.col("_before_range"), carried_max)
    return scanned.withColumn("seen_max", seen).drop("_range", "_before_row", "_before_range")


def _horizon_day(max_quoted_at, lateness_hours: int):
    """First UTC day (as days since epoch) that an on-time quote can still belong to."""
    micros = F.unix_micros(max_quoted_at) - F.lit(lateness_hours * 3_600_000_000)
    return F.floor(micros / F.lit(86_400_000_000))


def _usable():
    return (
        F.col("code").isNotNull()
        & F.col("date").isNotNull()
        & F.col("rate").isNotNull()
        & ~F.isnan("rate")
    )


def day_state_batch(
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    output_dir: str,
    lateness_hours: int = 24,
) -> None:
    """Process one micro-batch of deduplicated quotes (see the module description)."""
    spark = batch.sparkSession
    max_path = f"{state_dir}/max"
    open_path = f"{state_dir}/open"
    prev_max = latest_version(spark, max_path, "max_quoted_at timestamp", before=batch_id)
    carried = prev_max.select(F.max("max_quoted_at")).scalar()

    # Reading the batch again would run the stream's deduplication again.
    rows = batch.select("code", "date", "rate", "quoted_at", "quote_id", "received_at").persist()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scanned = _with_prefix_max(rows, carried, ranges)
    late_us = F.unix_micros("seen_max") - F.unix_micros("quoted_at")
    late = F.coalesce(late_us > F.lit(lateness_hours * 3_600_000_000), F.lit(False))
    scanned = scanned.withColumn("late", late).where(_usable()).persist()
    try:
        new_max = F.greatest(carried, rows.select(F.max("quoted_at")).scalar())
        (
            spark.range(1)
            .select(new_max.alias("max_quoted_at"))
            .write.mode("overwrite")
            .parquet(version_path(max_path, batch_id))
        )

        on_time = scanned.where(~F.col("late")).groupBy("code", "date").agg(
            F.max(F.struct("quoted_at", "quote_id", "rate")).alias("close"),
            F.min("rate").alias("low"),
            F.max("rate").alias("high"),
            F.lit(0).cast("bigint").alias("n_late"),
        )
        late_counts = scanned.where(F.col("late")).groupBy("code", "date").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_late")
        )
        previous = latest_version(spark, open_path, OPEN_SCHEMA, before=batch_id)
        # Days before the horizon of the previous batches are already appended.
        closed_before = F.unix_date("date") < _horizon_day(carried, lateness_hours)
        late_open = late_counts.where(~F.coalesce(closed_before, F.lit(False)))
        late_closed = late_counts.where(F.coalesce(closed_before, F.lit(False)))
        no_close = CLOSE_TYPE
        merged = (
            previous.unionByName(on_time)
            .unionByName(
                late_open.select(
                    "code",
                    "date",
                    F.lit(None).cast(no_close).alias("close"),
                    F.lit(None).cast("double").alias("low"),
                    F.lit(None).cast("double").alias("high"),
                    "n_late",
                )
            )
            .groupBy("code", "date")
            .agg(
                F.max("close").alias("close"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.sum("n_late").cast("bigint").alias("n_late"),
            )
        )
        finished = F.unix_date("date") < _horizon_day(new_max, lateness_hours)
        merged = merged.persist()
        out_rows = merged.where(finished).select(
            "code",
            "date",
            F.col("close.rate").alias("close_rate"),
            "low",
            "high",
            "n_late",
        ).unionByName(
            late_closed.select(
                "code",
                "date",
                F.lit(None).cast("double").alias("close_rate"),
                F.lit(None).cast("double").alias("low"),
                F.lit(None).cast("double").alias("high"),
                "n_late",
            )
        )
        out_rows.write.mode("overwrite").parquet(version_path(output_dir, batch_id))
        merged.where(~finished).select(*OPEN_COLUMNS).write.mode("overwrite").parquet(
            version_path(open_path, batch_id)
        )
        merged.unpersist()
    finally:
        scanned.unpersist()
        rows.unpersist()


def run_quote_days(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str | None,
    checkpoint_dir: str,
    lateness_hours: int = 24,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed quote files (parquet) through the day state (see the module description).

    The day state lives in ``state_dir``, by default ``<checkpoint_dir>/day_state``,
    so that progress and state are kept and moved together.
    """
    if state_dir is None:
        state_dir = default_state_dir(checkpoint_dir)
    quotes = (
        spark.readStream.schema(QUOTES)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(landing_dir)
        .dropDuplicates(["quote_id"])
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        day_state_batch(batch, batch_id, state_dir, output_dir, lateness_hours)

    writer = quotes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def default_state_dir(checkpoint_dir: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}/day_state"


def read_quote_days(spark: SparkSession, output_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current per-(code, date) result: appended finished days, plus open days when ``state_dir`` is given.

    Rows of a day appended in several batches (its close, then late counts)
    are merged; days without an on-time usable quote are left out.  Only
    committed batch folders are read.
    """
    rows = all_versions(spark, output_dir, OUTPUT_SCHEMA)
    if state_dir is not None:
        open_days = latest_version(spark, f"{state_dir}/open", OPEN_SCHEMA).select(
            "code", "date", F.col("close.rate").alias("close_rate"), "low", "high", "n_late"
        )
        rows = rows.unionByName(open_days)
    return (
        rows.groupBy("code", "date")
        .agg(
            F.max("close_rate").alias("close_rate"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n_late").cast("bigint").alias("n_late"),
        )
        .where(F.col("close_rate").isNotNull())
    )
