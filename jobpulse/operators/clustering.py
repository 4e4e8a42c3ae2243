"""Euclidean k-means over per-mille job vectors.

A single fit uses ``pyspark.ml.clustering.KMeans`` (k-means|| initialisation,
one distributed pass per iteration). The published model is its list of centres;
every job is then assigned to its nearest published centre by an Arrow-batched
``mapInArrow`` task holding the centres (k × dimensions doubles, bounded by
k). That keeps assignments consistent with the published centres, with ties
going to the lower cluster number.

A sweep over many k moves the centres of all its models in the same passes
over the cached input (``many_fits``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.functions.vectors import as_matrix, nearest
from jobpulse.operators.many_fits import fit_together

# Largest model whose centres are shipped to every task (k × dimensions doubles).
MAX_MODEL_DOUBLES = 50_000_000


@dataclass
class ClusterModel:
    centres: np.ndarray
    iterations: int
    converged: bool


def assign_clusters(points: DataFrame, centres: np.ndarray, features_col: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, lowest number on ties) and its ``d2``."""
    centres = np.asarray(centres, dtype=np.float64)
    if centres.size > MAX_MODEL_DOUBLES:
        raise ValueError(f"model of {centres.size} doubles is too large to ship to tasks")
    schema = T.StructType(points.schema.fields + [T.StructField("cluster", T.IntegerType()), T.StructField("d2", T.DoubleType())])

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                idx, d2 = nearest(as_matrix(batch.column(features_col)), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(idx, pa.int32()), pa.array(d2)], names=schema.names)

    return points.mapInArrow(assign, schema)


def assign_to_each(points: DataFrame, models: dict[int, ClusterModel], features_col: str = "features") -> DataFrame:
    """Each point's other columns with ``k, cluster, d2``, a row for each model, in one pass over the points."""
    if sum(m.centres.size for m in models.values()) > MAX_MODEL_DOUBLES:
        raise ValueError("the models are too large to ship to tasks together")
    kept = [f for f in points.schema.fields if f.name != features_col]
    added = [T.StructField("k", T.IntegerType()), T.StructField("cluster", T.IntegerType()), T.StructField("d2", T.DoubleType())]
    schema = T.StructType([*kept, *added])
    centres = {k: np.asarray(m.centres, dtype=np.float64) for k, m in models.items()}

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                matrix, rest = as_matrix(batch.column(features_col)), [batch.column(f.name) for f in kept]
                for k, of_model in centres.items():
                    idx, d2 = nearest(matrix, of_model)
                    columns = [*rest, pa.array(np.full(len(idx), k), pa.int32()), pa.array(idx, pa.int32()), pa.array(d2)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return points.mapInArrow(assign, schema)


def cluster_cost(assigned: DataFrame) -> DataFrame:
    """One row: ``jobs`` and ``cost`` (sum of d2)."""
    return assigned.agg(F.count(F.lit(1)).alias("jobs"), F.coalesce(F.sum("d2"), F.lit(0.0)).alias("cost"))


def cluster_profiles(assigned: DataFrame, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """``cluster, jobs, rank, skill, weight``: the skills with the largest mean value in each cluster, ties to the smaller position.

    ``assigned`` has ``cluster, features``. Means are taken over all jobs of the cluster and rounded to 6 decimals.
    """
    means = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("jobs"), Summarizer.mean(array_to_vector("features")).alias("mean"))
    cells = means.select("cluster", "jobs", F.posexplode(vector_to_array("mean")).alias("pos", "weight")).withColumn("weight", F.round("weight", 6))
    top = cells.where("weight > 0").withColumn("rank", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("weight"), "pos"))).where(F.col("rank") <= n)
    return top.join(vocabulary.select("pos", "skill"), "pos").select("cluster", "jobs", "rank", "skill", "weight")


def centres_frame(spark, centres: np.ndarray) -> DataFrame:
    """``cluster int, center array<double>`` from a centre matrix."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(np.asarray(centres))]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def lowest_id_centres(features: DataFrame, k: int = 20, id_col: str = "job_id") -> np.ndarray:
    """Features of the k rows with the smallest ids, in id order (a bounded top-k)."""
    rows = features.orderBy(id_col).limit(k).select("features").collect()
    return np.array([r[0] for r in rows], dtype=np.float64)


def mean_vector(features: DataFrame) -> np.ndarray:
    """Element-wise mean of all feature vectors (one distributed aggregation)."""
    vec = features.select(array_to_vector("features").alias("v"))
    row = vec.agg(Summarizer.mean(F.col("v")).alias("m")).first()
    return np.asarray(row["m"].toArray(), dtype=np.float64)


def few_distinct_vectors(features: DataFrame, k: int) -> list[tuple] | None:
    """The distinct vectors, sorted, if there are at most ``k`` of them; else None.

    Distinct 64-bit hashes are counted first (8 bytes per row cross the
    shuffle, not the vector): more than k hashes means more than k vectors.
    Otherwise each of the at most k hash values collects its distinct vectors
    (de-duplicated map-side, at most k + 1 kept per hash), so the driver
    receives at most k × (k + 1) vectors.
    """
    hashed = features.select(F.xxhash64("features").alias("h"), "features")
    if hashed.select("h").distinct().limit(k + 1).count() > k:
        return None
    groups = hashed.groupBy("h").agg(F.slice(F.collect_set("features"), 1, k + 1).alias("vs")).collect()
    vectors = sorted({tuple(v) for g in groups for v in g["vs"]})
    return vectors if len(vectors) <= k else None


def fit_kmeans(features: DataFrame, k: int, max_iter: int, seed: int) -> ClusterModel:
    """Fit Euclidean k-means; k = 1 is the mean vector, computed exactly.

    With no more distinct vectors than k, each vector is its own centre (cost
    0).
    """
    if k == 1:
        return ClusterModel(mean_vector(features)[None, :], 1, True)
    distinct = few_distinct_vectors(features, k)
    if distinct is not None:
        return ClusterModel(np.array(distinct, dtype=np.float64), 0, True)
    vec = features.select(array_to_vector("features").alias("v"))
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="v", predictionCol="p")
    model = km.fit(vec)
    iterations = model.summary.numIter
    centres = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    return ClusterModel(centres, iterations, iterations < max_iter)


def single_cluster(features: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """The one-cluster model: mean centre and its cost."""
    centre = mean_vector(features)
    cost = cluster_cost(assign_clusters(features.select("features"), centre[None, :]))
    return centre, cost


def _fit_many(features: DataFrame, ks: list[int], max_iter: int, seed: int) -> dict[int, ClusterModel]:
    """Fit every k; those with fewer clusters than distinct vectors share their passes over the points."""
    # one bounded check serves every k: at most max(ks) + 1 distinct rows
    distinct = few_distinct_vectors(features, max(ks))
    exact = {k: ClusterModel(np.array(distinct, dtype=np.float64), 0, True) for k in ks if k > 1 and distinct is not None and len(distinct) <= k}
    if 1 in ks:
        exact[1] = fit_kmeans(features, 1, max_iter, seed)
    others = [k for k in ks if k not in exact]
    fitted = fit_together(features, others, max_iter, seed) if others else {}
    return {k: exact[k] if k in exact else ClusterModel(*fitted[k]) for k in ks}


def cost_curve(features: DataFrame, ks: list[int], max_iter: int = 100, seed: int = 1) -> DataFrame:
    """``k, cost`` for every k: cost recomputed from each fit's published centres."""
    cached = features.select("features").persist()
    try:
        models = _fit_many(cached, ks, max_iter, seed)
        costs = dict(assign_to_each(cached, models).groupBy("k").agg(F.sum("d2")).collect())  # one row for each k
    finally:
        cached.unpersist()
    return features.sparkSession.createDataFrame([(int(k), float(costs.get(k, 0.0))) for k in ks], "k int, cost double")


def model_sweep(features: DataFrame, ks: list[int], max_iter: int, seed: int):
    """For each k: models, and named assignments with the model's cost.

    Returns ``(models, assignments)`` where assignments has
    ``k, job_id, job_name, cluster, d2, cost``. The caller persists or writes the
    assignments and then releases ``features``.
    """
    models = _fit_many(features, ks, max_iter, seed)
    allk = assign_to_each(features.select("job_id", "job_name", "features"), models)
    costs = allk.groupBy("k").agg(F.sum("d2").alias("cost"))
    out = allk.join(F.broadcast(costs), "k").select("k", "job_id", "job_name", "cluster", "d2", "cost")
    return models, out
