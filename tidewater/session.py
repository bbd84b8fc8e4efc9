"""Session settings and per-run workspaces.

Every job keeps its tables, checkpoints and staged files under one workspace
folder.  The workspace lives in the shared folder named by the session's
``spark.checkpoint.dir`` so that any executor can reach it; a local session
without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session pinned to UTC with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(UTC_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as JSON does; otherwise such a message counts as no JSON at all."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session
    without the setting gets a temporary folder of its own; a cluster session
    without it is a configuration error, since executors could not share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A folder and a catalog database owned by one run of one job."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def checkpoint(self, job: str, table: str) -> str:
        """Checkpoint folder for one job writing one table."""
        return self.path("checkpoints", _safe(job), _safe(table))


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", name)


def apply_job_settings(spark: SparkSession) -> None:
    """Session settings every job relies on.

    Partition discovery of a table with many partitions runs as a Spark job;
    its width follows the cluster's parallelism instead of a fixed 10,000
    tasks, so listing a few hundred partition folders takes one wave.
    """
    try:
        width = max(1, int(spark.sparkContext.defaultParallelism))
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(width))
    except Exception:
        pass
    allow_repeated_keys(spark)
    # Streaming queries report their progress through Spark's metrics system too.
    spark.conf.set("spark.sql.streaming.metricsEnabled", "true")


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh workspace folder and database for one run of ``job``."""
    apply_job_settings(spark)
    token = uuid.uuid4().hex[:12]
    root = f"{shared_root(spark)}/{_safe(job)}-{token}"
    if root.startswith("/") or root.startswith("file:"):
        os.makedirs(root.replace("file:", "", 1), exist_ok=True)
    database = f"tw_{_safe(job).replace('-', '_').replace('.', '_')}_{token}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    return Workspace(root=root, database=database)


def input_table(spark: SparkSession, data_dir: str, name: str):
    """Read one captured input table ``<data_dir>/<name>.parquet``."""
    allow_repeated_keys(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are cached while the checkpoint is written, so the plan runs a
    single time (an uncached checkpoint evaluates its input twice).  The
    checkpoint lives in the session's checkpoint folder and survives the loss
    of executors.
    """
    from pyspark import StorageLevel
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
