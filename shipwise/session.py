"""Session construction and the shared folders jobs write to.

Written tables, model files and streaming checkpoints live under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). A local session without that setting gets a fresh scratch folder,
which is only ever done for local runs and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "shipwise.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "shipwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for the jobs in this package.

    Adaptive execution coalesces small shuffles, splits skewed join
    partitions and turns joins into broadcasts only when the runtime size of
    a side is under the threshold, so no broadcast depends on a guess.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; only a local session without it gets a
    new scratch folder, which is then registered as the session's setting.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder the executors can reach")
    root = tempfile.mkdtemp(prefix="shipwise-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the tables jobs write (``shipwise.warehouse.dir`` if set)."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/shipwise-warehouse"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/{name}"


def source_key(root: str) -> str:
    """A folder name that identifies an input folder (its name plus a short digest)."""
    clean = root.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(clean))
    return f"{name}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/shipwise-runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` or None when it is remote."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
