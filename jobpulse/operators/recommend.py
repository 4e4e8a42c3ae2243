"""Recommending jobs for whole tables of candidate profiles.

1. :func:`vectorize_profiles` places each profile's ratings at vocabulary
   positions and scales them to parts per thousand of the rating sum.
2. Profiles are routed to their nearest cluster centre
   (:func:`jobpulse.operators.clustering.assign_clusters`).
3. :func:`nearest_in_cluster` ranks the jobs of the routed cluster only.

Step 3 never materialises profile × job pairs as rows. Jobs and profiles of a
cluster are cut into blocks of bounded size; each (cluster, job block, profile
block) group meets in one ``cogroup`` task that computes distances with NumPy
and emits only each profile's n best jobs of that block. A final window over
at most ``n × job blocks`` rows per profile keeps the overall n best. A hot
cluster (a third of all jobs) is therefore spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.vectors import as_matrix, nearest_n
from jobpulse.operators.clustering import assign_clusters
from jobpulse.session import bounded_broadcast

PER_MILLE = 1000.0
MAX_BROADCAST_VOCABULARY = 1_000_000
DEFAULT_BLOCK_ROWS = 20_000


def vectorize_profiles(profiles: DataFrame, vocabulary: DataFrame, dimensions: int) -> DataFrame:
    """``profile_id, features`` over a vocabulary of ``dimensions`` positions.

    Entries whose name is not exactly a vocabulary term are ignored; a null
    value counts as 0. The divisor sums all remaining entries, repeats included;
    a repeated term keeps its last rating in list order. Profiles with no list,
    no known entry or a zero sum give no row.
    """
    entries = profiles.select("profile_id", F.posexplode("skills").alias("lpos", "e")).select(
        "profile_id", "lpos", F.col("e.name").alias("name"), F.coalesce(F.col("e.value"), F.lit(0)).cast("bigint").alias("v")
    )
    vocab = vocabulary.select(F.col("skill").alias("name"), F.col("pos").alias("vpos"))
    known = entries.join(bounded_broadcast(vocab, MAX_BROADCAST_VOCABULARY), "name")
    # one shuffle by profile_id serves both aggregations below
    per_term = known.repartition("profile_id").groupBy("profile_id", "vpos").agg(
        F.max_by("v", "lpos").alias("last"), F.sum("v").alias("term_sum")
    )
    per_profile = per_term.groupBy("profile_id").agg(
        F.sum("term_sum").alias("total"), F.map_from_entries(F.collect_list(F.struct("vpos", "last"))).alias("m")
    )
    divisor = F.nullif(F.col("total").cast("double"), F.lit(0.0))  # vectors may be computed before zero sums are dropped
    feats = F.transform(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        lambda i: F.coalesce(F.element_at("m", i), F.lit(0)).cast("double") / divisor * F.lit(PER_MILLE),
    )
    return per_profile.where(F.col("total") != 0).select("profile_id", feats.alias("features"))


def _blocks(df: DataFrame, rows_per_block: int, name: str) -> DataFrame:
    """Number of blocks per cluster: ``cluster, <name>`` (one row per cluster)."""
    return df.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_block)).cast("int").alias(name))


def nearest_in_cluster(
    routed: DataFrame,
    jobs: DataFrame,
    n: int = 5,
    rows_per_block: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Up to n nearest jobs of the profile's own cluster: ``profile_id, rank, job_id, d2``.

    ``routed`` has ``profile_id, cluster, features``; ``jobs`` has
    ``job_id, cluster, features``. Ranked by d2, ties by smaller job_id.
    """
    jb = _blocks(jobs, rows_per_block, "jblocks")
    pb = _blocks(routed, rows_per_block, "pblocks")
    counted = jb.join(pb, "cluster").collect()  # one row per cluster, bounded by the model's k
    sizes = F.broadcast(routed.sparkSession.createDataFrame(counted, "cluster int, jblocks int, pblocks int"))
    # a pair of blocks is small in bytes and large in work, so the number of tasks follows the pairs, not the bytes
    tasks = max(1, sum(r["jblocks"] * r["pblocks"] for r in counted))
    jobs_b = (
        jobs.join(sizes, "cluster")
        .withColumn("jblock", F.pmod(F.xxhash64("job_id"), F.col("jblocks")).cast("int"))
        .withColumn("pblock", F.explode(F.sequence(F.lit(0), F.col("pblocks") - 1)))
        .select("cluster", "jblock", "pblock", "job_id", "features")
    )
    prof_b = (
        routed.join(sizes, "cluster")
        .withColumn("pblock", F.pmod(F.xxhash64("profile_id"), F.col("pblocks")).cast("int"))
        .withColumn("jblock", F.explode(F.sequence(F.lit(0), F.col("jblocks") - 1)))
        .select("cluster", "jblock", "pblock", "profile_id", "features")
    )

    def best_of_block(job_rows: pa.Table, profile_rows: pa.Table) -> pa.Table:
        if len(job_rows) == 0 or len(profile_rows) == 0:
            return pa.table({"profile_id": pa.array([], pa.int64()), "job_id": pa.array([], pa.int64()), "d2": pa.array([], pa.float64())})
        job_ids, profile_ids = job_rows["job_id"].to_numpy(), profile_rows["profile_id"].to_numpy()
        profile, job, d2 = nearest_n(as_matrix(profile_rows["features"]), as_matrix(job_rows["features"]), job_ids, n)
        return pa.table({"profile_id": profile_ids[profile], "job_id": job_ids[job], "d2": d2})

    keys = ["cluster", "jblock", "pblock"]
    blocks = [rows.repartition(tasks, *keys).groupBy(*keys) for rows in (jobs_b, prof_b)]
    cand = blocks[0].cogroup(blocks[1]).applyInArrow(best_of_block, "profile_id long, job_id long, d2 double")
    w = Window.partitionBy("profile_id").orderBy("d2", "job_id")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("profile_id", F.col("rank").cast("int").alias("rank"), "job_id", "d2")


def recommend_jobs(vectors: DataFrame, centres: np.ndarray, assignments: DataFrame, names: DataFrame, n: int = 5) -> DataFrame:
    """``profile_id, rank, job_id, job_name, cluster, d2``: the nearest jobs of each profile's own cluster, with their names.

    ``vectors`` has ``profile_id, features``, ``assignments`` the model's ``job_id, cluster, features``.
    """
    routed = assign_clusters(vectors, centres).select("profile_id", "cluster", "features")
    ranked = nearest_in_cluster(routed, assignments, n)
    named = ranked.join(names.select("job_id", "job_name"), "job_id", "left").join(routed.select("profile_id", "cluster"), "profile_id")
    return named.select("profile_id", "rank", "job_id", "job_name", "cluster", "d2")


def skill_gaps(recommended: DataFrame, features: DataFrame, vectors: DataFrame, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """``profile_id, rank, skill, demand, jobs``: what the jobs recommended to each profile ask for most and it lacks.

    ``demand`` is a skill's mean over the recommended jobs, rounded to 6 decimals, ``jobs`` how many of them
    ask for it. A profile has a skill if its value in ``vectors`` is above 0. Ties go to the smaller position.
    """
    cells = lambda rows, key: rows.select(key, F.posexplode("features").alias("pos", "value")).where("value > 0")
    asked = recommended.select("profile_id", "job_id").join(cells(features, "job_id"), "job_id").groupBy("profile_id", "pos").agg(F.sum("value").alias("sum"), F.count(F.lit(1)).cast("int").alias("jobs"))
    offers = recommended.groupBy("profile_id").agg(F.count(F.lit(1)).alias("offers"))
    lacking = asked.join(cells(vectors, "profile_id").select("profile_id", "pos"), ["profile_id", "pos"], "left_anti").join(offers, "profile_id")
    wanted = lacking.withColumn("demand", F.round(F.col("sum") / F.col("offers"), 6)).where("demand > 0")
    top = wanted.withColumn("rank", F.row_number().over(Window.partitionBy("profile_id").orderBy(F.desc("demand"), "pos"))).where(F.col("rank") <= n)
    return top.join(bounded_broadcast(vocabulary.select("pos", "skill"), MAX_BROADCAST_VOCABULARY), "pos").select("profile_id", "rank", "skill", "demand", "jobs")
