"""Session settings and shared storage locations for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Settings that results depend on: window bounds are stored as UTC wall times,
# and a JSON object that repeats a key is still a document.
RESULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def use_utc(spark: SparkSession) -> None:
    """Pins the session zone to UTC, and lets VARIANT documents repeat keys."""
    for key, value in RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`, which a cluster points at storage every
    executor can reach. A local-mode session without the setting gets a fresh
    folder of its own, recorded in the setting; a cluster session without it is
    an error, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="cadence-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Settings for large inputs. AQE starts from many shuffle partitions and
# coalesces them to about the advisory size, splits skewed join partitions,
# and scans read splits of at most 128 MB; window and session state lives
# in RocksDB so it can exceed executor memory; streamed sessions are merged
# within each task before they are shuffled, so a busy user sends few rows.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "134217728",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> dict[str, str]:
    """Sets each scale setting the session has not set itself; returns what it set.

    The state store provider is fixed per checkpoint, so set it before a
    streaming query first starts.
    """
    applied = {}
    for key, value in (settings or SCALE_SETTINGS).items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
