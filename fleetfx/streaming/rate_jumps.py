"""Alerts for quotes that jump away from their currency's previous quote.

Quotes are read in arrival order: files in landing order, and within the
stream by (received_at, quote_id).  A quote older than one that was read before
it is ignored.  So the quote to compare with is always the greatest by
(quoted_at, received_at, quote_id) of those read before, and a redelivered
quote, however late, is never greater than that.  One such quote per code is
all the state there is; it is written per batch, like the alerts, so a
replayed batch gives the same alerts in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfx.operators.as_of import greatest_before, is_positive_rate
from fleetfx.schemas import QUOTES
from fleetfx.streaming.versions import all_versions, latest_version, version_path

ALERTS_SCHEMA = "quote_id bigint, code string, source string, quoted_at timestamp, rate double, previous_rate double, change double"
_LAST = "code string, quote struct<quoted_at:timestamp,received_at:timestamp,quote_id:bigint,rate:double>"


def jumps_in_batch(batch: DataFrame, last: DataFrame, threshold: float, span_minutes: int = 60) -> tuple[DataFrame, DataFrame]:
    """The alerts of a batch of quotes, and each code's last quote after it.

    ``last`` (code, quote) holds the last quotes before the batch.
    """
    usable = batch.where(F.col("code").isNotNull() & is_positive_rate()).select(
        "code", "source", F.struct("quoted_at", "received_at", "quote_id", "rate").alias("quote"),
        F.floor(F.unix_micros("received_at") / (span_minutes * 60_000_000)).alias("_span"),
    )
    # Quotes from before the batch have no span and so come before all others.
    rows = usable.unionByName(last.select("code", "quote"), allowMissingColumns=True)
    order = [F.col("quote.received_at"), F.col("quote.quote_id")]
    compared = greatest_before(rows, "code", "_span", order, "quote", "_previous")
    change = F.col("quote.rate") / F.col("_previous.rate") - 1
    alerts = compared.where(F.col("_span").isNotNull() & (F.col("quote") > F.col("_previous")) & (F.abs(change) > threshold)).select(
        "quote.quote_id", "code", "source", "quote.quoted_at", "quote.rate", F.col("_previous.rate").alias("previous_rate"), change.alias("change")
    )
    return alerts, rows.groupBy("code").agg(F.max("quote").alias("quote"))


def run_rate_jumps(
    spark: SparkSession,
    landing_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    threshold: float = 0.02,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch landed quote files (parquet) and append an alert for every change beyond ``threshold``."""
    state_dir = f"{checkpoint_dir.rstrip('/')}/last_quotes"

    def process(batch: DataFrame, batch_id: int) -> None:
        last = latest_version(spark, state_dir, _LAST, before=batch_id)
        alerts, after = jumps_in_batch(batch, last, threshold)
        alerts.write.mode("overwrite").parquet(version_path(alerts_dir, batch_id))
        after.write.mode("overwrite").parquet(version_path(state_dir, batch_id))

    quotes = spark.readStream.schema(QUOTES).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(landing_dir)
    writer = quotes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_rate_jumps(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts of committed batches."""
    return all_versions(spark, alerts_dir, ALERTS_SCHEMA)
