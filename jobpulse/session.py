"""Session construction and cluster-wide helpers.

The helpers here encode the execution choices every job relies on:

* AQE on, with skew-join splitting and partition coalescing, so hot keys
  (one city, one title, one skill, one recruiter) are handled at run time;
* a shared checkpoint folder taken from ``spark.checkpoint.dir``; jobs never
  invent a machine-local temporary folder;
* a size-checked broadcast: a side is hinted for broadcast only after its row
  count has been proven below a bound, otherwise the planner keeps a shuffle join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # iterative jobs run hundreds of short queries; keep little status history
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "jobpulse", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and intermediate tables go below it, so
    they survive the loss of any executor. Where the session names none, the
    folder ``_checkpoints`` below ``spark.sql.warehouse.dir`` (the shared table
    location) is used instead.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_scratch_paths: set[str] = set()  # folders named by this process


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _scratch_paths.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``scratch_path`` named in this process, once nothing reads it any more."""
    if path not in _scratch_paths:
        raise ValueError(f"{path} is no scratch folder of this process")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _scratch_paths.discard(path)


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the rows read from it."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap even on
    a large input; beyond the bound the frame is returned unhinted and the
    planner chooses a shuffle join (or AQE converts it if it turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
