"""Spark session settings the jobs rely on, and where jobs may write."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or plans; applied by ``configure``.
SESSION_SETTINGS = {
    # Calendar days and hour windows are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition folder values such as run_date=2024-01-02 stay strings.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # A repeated key in a JSON object is valid: its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Replacing one partition of a partitioned table leaves the others alone.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``SESSION_SETTINGS`` to a session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "placetier") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a ``(spark, tables_dir)`` job: it applies ``SESSION_SETTINGS`` first.

    Jobs of a single run also take ``run_date``; without it they pick a run from the data.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
        configure(spark)
        return fn(spark, tables_dir, **options)

    return run


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, since executors cannot share a
    machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a path every executor can reach."
            )
        value = tempfile.mkdtemp(prefix="placetier-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/placetier/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    The rows are persisted while the checkpoint is written (otherwise Spark
    computes the plan a second time for the write) and unpersisted after, so
    later stages read the checkpoint files and survive lost executors.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
