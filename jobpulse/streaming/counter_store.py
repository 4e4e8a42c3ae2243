"""One table of current counter totals, folded from the folders that a stream writes batch by batch.

Each compaction writes a new version with one folder per metric, and then a small marker file that makes it
current. Readers take the newest marked version, so they see complete totals before, during
and after a compaction. A key's totals are those of its latest batch; batches that are newer
than a version replace its totals.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators.demand import BAND_COLUMNS, METRICS

VALUES = ["count", *BAND_COLUMNS]
TOTALS = ["metric", "type", "last_batch", *VALUES]


def latest_totals(updates: DataFrame) -> DataFrame:
    """``metric, type, last_batch`` and the totals of each key's latest batch, from rows that have these columns."""
    latest = updates.groupBy("metric", "type").agg(F.max("last_batch").alias("last_batch"), F.max_by(F.struct(*VALUES), "last_batch").alias("totals"))
    return latest.select("metric", "type", "last_batch", "totals.*")


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system, whatever store it is in."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, totals_dir: str) -> int:
    """The newest complete version; 0 if there is none."""
    folder, files = _folder(spark, totals_dir)
    if not files.exists(folder):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max([0, *[int(found[1]) for name in names if (found := re.fullmatch(r"complete-(\d+)", name))]])


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The current totals; no rows before the first compaction."""
    schema = f"type string, last_batch bigint, {', '.join(f'`{c}` bigint' for c in VALUES)}, metric string"
    version = current_version(spark, totals_dir)
    rows = spark.read.schema(schema).parquet(f"{totals_dir}/version-{version}") if version else spark.createDataFrame([], schema)
    return rows.select(TOTALS)


def compact(spark: SparkSession, updates: DataFrame, totals_dir: str) -> int:
    """Fold ``updates`` into the current totals and return the new version.

    Updates have ``batch_id, metric, type`` and the absolute totals after that batch, in any order and possibly repeated.
    The versions before stay, for readers that have begun with them.
    """
    version = current_version(spark, totals_dir) + 1
    new = updates.select("metric", "type", F.col("batch_id").cast("bigint").alias("last_batch"), *VALUES)
    totals = latest_totals(read_totals(spark, totals_dir).unionByName(new))
    # an attempt that was cut off before its marker may have left part of this version
    totals.write.mode("overwrite").partitionBy("metric").parquet(f"{totals_dir}/version-{version}")
    marker, files = _folder(spark, f"{totals_dir}/complete-{version}")
    files.create(marker, False).close()
    return version


def store_updates(spark: SparkSession, store_dir: str, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """All rows that the counter stream wrote below ``store_dir``: ``batch_id, metric, type`` and totals."""
    rows = None
    for metric in metrics:
        own = spark.read.parquet(f"{store_dir}/{metric}").select("batch_id", F.lit(metric).alias("metric"), "type", *VALUES)
        rows = own if rows is None else rows.unionByName(own)
    return rows


def current_totals(spark: SparkSession, store_dir: str, totals_dir: str, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Totals of the current version with all batches that were written after it; older batch folders are not read."""
    compacted = read_totals(spark, totals_dir)
    folded = compacted.agg(F.max("last_batch")).first()[0]
    updates = store_updates(spark, store_dir, metrics)
    newer = updates if folded is None else updates.where(F.col("batch_id") > folded)
    return latest_totals(compacted.unionByName(newer.select("metric", "type", F.col("batch_id").cast("bigint").alias("last_batch"), *VALUES)))
