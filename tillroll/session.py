"""Spark session settings and the shared work folder.

Reports need exact decimals and zone-less timestamps, so sessions run with ANSI mode, the
UTC zone and adaptive query execution. Jobs that write intermediate tables put them under
the cluster's checkpoint folder (``spark.checkpoint.dir``), which must be shared storage on a
cluster; a local folder is only made when the setting is absent, as in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Deletes a query's shuffle files when it ends; else they stay until the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that ``materialize`` has made within the ``materialize_result`` that is under way.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_query_settings(spark)
    return spark


def apply_query_settings(spark: SparkSession) -> None:
    """Pin the settings that change results (zone, ANSI) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for a ``repartition`` that adaptive execution must not merge."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage, and a missing setting is an error. Only a
    local-mode session without the setting gets a fresh local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    local = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def materialize(df, compression: str | None = None):
    """Write a DataFrame once as Parquet under the checkpoint folder and return it read back.

    Used after expensive steps (parsing, per-round state): later filters would otherwise be
    pushed below the parse and repeat it, and a lost executor would redo it from the raw files.
    Unlike ``DataFrame.checkpoint``, which computes an uncached plan twice (once to count, once
    to write), this computes it once, and the read-back is a pruned columnar scan. ``compression``
    names a Parquet codec other than the session's, such as ``zstd`` for large repetitive text.
    """
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), f"stage-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    made = _made.get()
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


def materialize_result(make: Callable[[], DataFrame], compression: str | None = None) -> DataFrame:
    """Store the DataFrame that ``make`` returns, then delete the tables that ``make`` stored on its way there.

    Those tables are often larger than the result. Nothing else may read them: ``make`` hands out only what it returns.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        df = make()
    finally:
        _made.reset(token)
    result = materialize(df, compression)
    spark = df.sparkSession
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result
