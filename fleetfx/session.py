"""Session helpers: where durable scratch data lives."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming progress write below this folder,
    so that a lost executor never takes durable state with it.  Only a session
    that runs in one local process may leave the folder unset; it then gets a
    temporary one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="fleetfx-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = fallback
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed in tests."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return os.fspath(uri)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
