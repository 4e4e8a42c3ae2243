"""Shuffling a corpus into training shards: a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets small enough for a
task's memory. The second shuffles each bucket (``shuffle`` is a Fisher-Yates
shuffle) and numbers the records through all buckets, whose sizes are counted
beforehand, so that each record is moved once. Record ``p`` of that order
goes to shard ``p % n`` as its record ``p // n``, so shards differ by one record
at most and have no gaps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobpulse.session import cut_lineage

BUCKET_BYTES = 32 << 20


def shard_records(records: DataFrame, shards: int, record_bytes: Column, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with ``shard`` (from 0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in each shard).

    ``record_bytes`` is what a record takes in memory; it sets the number of
    buckets, and no bucket depends on any one column, so no key makes a hot one.
    Columns must be of types that can be ordered, and not be called ``shard`` or
    ``slot``. Nulls are values like others; repeated rows all stay; an empty
    table gives no rows. ``records`` are read more than once and must be the same
    each time. Partitions follow the buckets, and so the slots of each shard.
    """
    total = records.agg(F.sum(record_bytes.cast("double"))).first()[0] or 0.0
    buckets = max(1, math.ceil(total / bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    scattered = records.select(record.alias("record"), F.pmod(F.xxhash64(F.lit(seed), record), F.lit(buckets)).alias("bucket"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = cut_lineage(sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))  # a row per bucket
    shuffled = (
        scattered.repartitionByRange(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    placed = shuffled.join(F.broadcast(starts), "bucket").select("start", F.posexplode("records").alias("at", "record"))
    position = F.col("start") + F.col("at")
    return placed.select("record.*", (position % shards).cast("int").alias("shard"), F.floor(position / shards).cast("long").alias("slot"))


def write_shards(records: DataFrame, path: str, shards: int, record_bytes: Column, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the shards as folders ``shard=0`` on below ``path``; within each, files and rows follow ``slot``."""
    placed = shard_records(records, shards, record_bytes, seed, bucket_bytes)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
