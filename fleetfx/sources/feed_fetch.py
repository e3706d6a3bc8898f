"""Fetching rate feeds on the executors and landing the raw snapshots.

Each configured endpoint URL is fetched by an executor with a timeout; the
response body, or the error, becomes one raw snapshot row.  Landed snapshots
are JSON-lines files of (source, fetched_at, body) records, one record per
fetch, appended to a landing folder that the incremental ingest reads.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.schemas import SNAPSHOTS

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)

FETCHED = "source string, fetched_at timestamp, body string, http_status int, error string"

# Microsecond timestamps in landed JSON, so fetched_at round-trips exactly.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fetch_one(url: str, timeout: float):
    started = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return started, resp.read().decode("utf-8", errors="backslashreplace"), resp.status, None
    except urllib.error.HTTPError as err:
        return started, None, err.code, f"HTTPError: {err.code} {err.reason}"
    except Exception as err:  # every failure becomes a row, never a failed task
        return started, None, None, f"{type(err).__name__}: {err}"


def _fetcher(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One frame per URL, so a task holds one body at a time.
            for url in batch["url"]:
                started, body, status, error = _fetch_one(url, timeout)
                yield pd.DataFrame(
                    {
                        "source": [url],
                        "fetched_at": [pd.Timestamp(started)],
                        "body": [body],
                        "http_status": pd.array([status], dtype="Int32"),
                        "error": [error],
                    }
                )

    return fetch


def fetch_feeds(
    endpoints: DataFrame,
    timeout: float = 10.0,
    active_only: bool = True,
    parallelism: int | None = None,
) -> DataFrame:
    r"""One raw snapshot row per endpoint URL: source, fetched_at, body, http_status, error.

    URLs are spread over ``parallelism`` tasks (default: one per URL up to the
    session's default parallelism), so slow endpoints do not queue behind
    each other; a URL listed more than once is fetched once.  Bodies are
    stored whole, with bytes that aren't UTF-8 written as ``\xNN``.  Non-2xx
    answers keep their status and carry no body.
    """
    urls = endpoints
    if active_only:
        urls = urls.where(F.col("active"))
    urls = urls.select("url").where(F.col("url").isNotNull()).distinct()
    spark = endpoints.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    return urls.repartition(n).mapInPandas(_fetcher(timeout), FETCHED)


def land_snapshots(snapshots: DataFrame, landing_dir: str) -> None:
    """Append snapshot records (source, fetched_at, body) as JSON-lines files."""
    (
        snapshots.select("source", "fetched_at", "body")
        .write.mode("append")
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(landing_dir)
    )


def read_landed_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed snapshot records as a batch DataFrame."""
    return (
        spark.read.schema(SNAPSHOTS)
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .json(landing_dir)
    )
