"""Running demand counters over posting files as they arrive.

Two streaming queries read the same feed folder:

* **counters** -- lines are de-duplicated on ``(file_name, line_no)``, parsed
  (:mod:`jobpulse.operators.postings`), fanned out into one row per counter
  they feed and summed by one ``groupBy(metric, type)`` in update mode. Spark
  keeps the all-time totals in its checkpointed state store, so a stop and a
  restart resume them exactly. Each micro-batch writes the *absolute* totals of
  the keys it changed to ``<store>/<metric>/batch_id=<N>``, overwriting that
  folder, so a replayed batch rewrites the same rows instead of adding again.
* **quarantine** -- 20-field lines whose headcount is unreadable are appended,
  with their reason, to a Parquet table beside the counters (file sink,
  exactly-once through its own log).

There is no watermark: totals never expire, and a late file counts when it
arrives. State grows with distinct lines and keys; on a cluster, run with the
RocksDB state store provider (``rocksdb=True``).

:func:`read_counters` gives current totals: per key, the row of the highest
batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators.demand import BAND_COLUMNS, METRICS, SALARY_METRICS, demand_counters
from jobpulse.operators.postings import parse_postings, posting_rejects, with_salary

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of posting lines from Parquet files landing in ``feed_dir``.

    Files already in the folder when the query starts are read too.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir).select("file_name", "line_no", "value")


def read_text_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw CSV feed files: one row per line, numbered from 1 within its file.

    A feed file is read whole (files are bounded by the feed's file size) so
    that line numbers are exact; the file name identifies its lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    whole = reader.text(feed_dir, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")
    body = F.regexp_replace("value", r"\r?\n\z", "")
    lines = whole.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "value"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def counter_updates(feed: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Streaming aggregate of all-time totals per ``(metric, type)``."""
    lines = feed.dropDuplicates(["file_name", "line_no"])
    counters = demand_counters(with_salary(parse_postings(lines, dedupe=False)))
    return counters if tuple(metrics) == METRICS else counters.where(F.col("metric").isin(*metrics))


def _write_batch(store_dir: str, metrics: tuple[str, ...]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for metric in metrics:
                rows = batch.where(F.col("metric") == metric).drop("metric")
                rows.write.mode("overwrite").parquet(f"{store_dir}/{metric}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_counters(
    spark: SparkSession,
    feed: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    metrics: tuple[str, ...] = METRICS,
    trigger: dict | None = None,
    rocksdb: bool = False,
) -> StreamingQuery:
    """Start the counters query (default trigger: every 3 seconds)."""
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (
        counter_updates(feed, metrics)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/counters")
        .foreachBatch(_write_batch(store_dir, tuple(metrics)))
    )
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def start_quarantine(
    feed: DataFrame, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append 20-field lines with an unreadable headcount, with their reason."""
    lines = feed.dropDuplicates(["file_name", "line_no"])
    rejects = posting_rejects(lines, dedupe=False).where(F.col("reason") == "headcount")
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start(quarantine_dir)


def run_demand_pipeline(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    metrics: tuple[str, ...] = METRICS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    rocksdb: bool = False,
) -> list[StreamingQuery]:
    """Start the counters query and, if asked, the quarantine query."""
    queries = [
        start_counters(
            spark, read_feed(spark, feed_dir, max_files_per_trigger), store_dir, checkpoint_dir, metrics, trigger, rocksdb
        )
    ]
    if quarantine_dir:
        queries.append(start_quarantine(read_feed(spark, feed_dir, max_files_per_trigger), quarantine_dir, checkpoint_dir, trigger))
    return queries


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_counters(spark: SparkSession, store_dir: str, metric: str, salary: bool) -> DataFrame:
    """Current totals of one counter table: each key's row from its latest batch."""
    rows = spark.read.parquet(f"{store_dir}/{metric}")
    values = ["count", *BAND_COLUMNS] if salary else ["count"]
    latest = rows.groupBy("type").agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    return latest.select("type", *[F.col("r")[c].alias(c) for c in values])


def read_all_counters(spark: SparkSession, store_dir: str, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Current totals of every counter table: ``metric, type, count, salary1..8``."""
    frames = []
    for metric in metrics:
        salary = metric in SALARY_METRICS
        df = read_counters(spark, store_dir, metric, True)
        if not salary:
            df = df.select("type", "count", *[F.lit(None).cast("bigint").alias(c) for c in BAND_COLUMNS])
        frames.append(df.select(F.lit(metric).alias("metric"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
