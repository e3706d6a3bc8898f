"""Versioned folders written once per micro-batch.

A batch writes its output or state to ``<root>/batch_id=<n>`` in overwrite
mode, so a replayed batch replaces its own folder.  Readers take only
versions whose write committed (the folder holds ``_SUCCESS``), and read that
one folder rather than discovering every version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder was committed, ascending."""
    pattern, fs = _fs(spark, f"{root.rstrip('/')}/{BATCH}=*/_SUCCESS")
    statuses = fs.globStatus(pattern)
    if statuses is None:
        return []
    ids = []
    for status in statuses:
        match = re.search(rf"{BATCH}=(\d+)/_SUCCESS$", status.getPath().toString())
        if match:
            ids.append(int(match.group(1)))
    return sorted(ids)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def latest_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` when given), or an empty frame."""
    ids = [i for i in committed_versions(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, ids[-1]))


def all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every committed version's rows (for append-style outputs written per batch)."""
    paths = [version_path(root, i) for i in committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
