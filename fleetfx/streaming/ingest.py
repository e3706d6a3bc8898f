"""Incremental ingestion of landed files with Structured Streaming.

Each job reads a landing folder as a file stream, keeps its progress (which
files are done) in a checkpoint folder and appends what it derives to an
output folder.  Run with ``available_now=True`` it processes every file not
yet processed and stops, so a scheduler can rerun it; a restart with no new
file appends nothing, and a file that arrives again under a new name is a
new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfx.schemas import INCIDENTS, QUOTES, SNAPSHOTS
from fleetfx.session import path_exists
from fleetfx.sources import incident_csv
from fleetfx.sources.feed_fetch import LANDING_TIMESTAMP_FORMAT
from fleetfx.sources.snapshots import normalize_rates
from fleetfx.streaming.versions import all_versions, version_path

# Stored lines are compressed to about a quarter of their size.
STORED_BYTES_PER_BATCH = 256 * 1024 * 1024

INCIDENT_TABLE_COLUMNS = ["file_name", "line_no"] + [f.name for f in INCIDENTS.fields]


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_incident_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse headerless incident CSV files as they land and append typed rows.

    Two streams work one after the other, because parsing has a fixed cost that
    many small files shouldn't pay again and again.  The first takes
    ``max_files_per_trigger`` files a micro-batch and only stores their lines,
    below ``checkpoint_dir``.  The second takes stored lines by size, numbers
    them, types the valid ones and quarantines the rest with file, line number
    and reason.  Each of its batches is written to its own ``batch_id=<n>``
    folder in overwrite mode, so a batch replayed after a failure replaces its
    own partial output instead of adding to it: together with the checkpoints
    this is exactly-once.  Readers take only committed folders (see
    :mod:`fleetfx.streaming.versions`).

    A checkpoint of the former single stream can't be continued and is refused,
    because its batches would be overwritten.

    Returns the second stream.  With ``available_now=False`` both go on running;
    ``spark.streams.awaitAnyTermination()`` notices when either fails.
    """
    if path_exists(spark, f"{checkpoint_dir.rstrip('/')}/offsets"):
        raise ValueError(f"{checkpoint_dir} was written by a single stream; ingest into new folders")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = landing_dir.rstrip("/")
    stored = f"{checkpoint_dir.rstrip('/')}/lines"
    files = incident_csv.text_lines(reader, landing_dir)
    # A part of a file is read by one task and stays in one stored file, in order.
    writer = (
        files.writeStream.format("parquet")
        .option("maxRecordsPerFile", "0")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/landed")
        .option("path", stored)
    )
    _run(writer, available_now, processing_time)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = incident_csv.number_lines(batch, root, F.col("row_index"))
        classified = incident_csv.classify_lines(lines).persist()
        try:
            valid, rejects = incident_csv.split_valid_and_rejects_from(classified)
            valid.write.mode("overwrite").parquet(version_path(table_dir, batch_id))
            rejects.write.mode("overwrite").parquet(version_path(quarantine_dir, batch_id))
        finally:
            classified.unpersist()

    lines = spark.readStream.schema(files.schema).option("maxBytesPerTrigger", str(STORED_BYTES_PER_BATCH)).parquet(stored)
    writer = (
        lines.select("*", "_metadata.row_index")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/parsed")
    )
    return _run(writer, available_now, processing_time)


INCIDENT_TABLE_SCHEMA = "file_name string, line_no int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in INCIDENTS.fields
)
REJECTS_SCHEMA = "file_name string, line_no int, line string, reason string"


def read_ingested_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended incident table: every committed batch folder."""
    return all_versions(spark, table_dir, INCIDENT_TABLE_SCHEMA).select(*INCIDENT_TABLE_COLUMNS)


def read_ingest_rejects(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined lines of every committed batch folder."""
    return all_versions(spark, quarantine_dir, REJECTS_SCHEMA)


def ingest_snapshot_files(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Normalize landed snapshot records and append them to a history partitioned by date.

    Landed files are JSON lines of (source, fetched_at, body) records, as
    written by :func:`fleetfx.sources.feed_fetch.land_snapshots`.  The parquet
    file sink commits each batch in its own log, which makes the append
    exactly-once across restarts.
    """
    reader = (
        spark.readStream.schema(SNAPSHOTS)
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rates = normalize_rates(reader.json(landing_dir))
    writer = (
        rates.writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", history_dir)
        .outputMode("append")
    )
    return _run(writer, available_now, processing_time)


def read_rate_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The appended rate history; the file sink's log limits it to committed batches."""
    cols = ["source", "fetched_at", "currency", "code", "rate", "date", "name"]
    return spark.read.parquet(history_dir).select(*cols)


ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the JVM heap.

    Needed when state grows with the data, such as every quote_id ever seen.
    Must be called before the query starts for the first time.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def dedup_quote_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each quote_id once, however late a redelivery arrives.

    The ids seen so far are streaming state keyed by quote_id, spread over
    the state store's partitions and saved with the checkpoint; the state is
    not bounded by a watermark because a redelivery may come at any time.
    """
    reader = spark.readStream.schema(QUOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    quotes = reader.parquet(landing_dir)
    writer = (
        quotes.dropDuplicates(["quote_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .outputMode("append")
    )
    return _run(writer, available_now, processing_time)
