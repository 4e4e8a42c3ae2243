"""Clustering and recommendation jobs over the job × skill count matrix.

Fixed-centre jobs use the vectors of the 20 lowest job ids as centres
(numbered 0..19 in id order), which makes every downstream step exactly
checkable. Fitted jobs run MLlib k-means with a caller-given seed and publish
their model as files; recommenders read the published files back, so a model
is served exactly as it was published.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import clustering as C
from jobpulse.operators import features as FE
from jobpulse.operators import recommend as R
from jobpulse.session import scratch_path, stored
from jobpulse.sources import model_files
from jobpulse.sources.count_files import read_count_matrix, skill_terms, write_count_matrix
from jobpulse.sources.tables import read_table, stream_path
from jobpulse.streaming.demand_stream import run_until_caught_up
from jobpulse.streaming.recommendation_stream import read_profiles, start_recommendations

FIXED_K = 20
FITTED_K = 20
FIT_MAX_ITER = 100
SWEEP_MAX_ITER = 100_000
CURVE_KS = list(range(1, 101))
SWEEP_KS = list(range(30, 51))
DEFAULT_SEED = 42
RECOMMENDATIONS = 5
JOBS_AT_ONCE = 5_000  # rows of the count matrix that one task parses


def _count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count matrix, spread by its number of jobs: a few packed megabytes hold many, each with hundreds of cells to parse."""
    matrix = read_table(spark, tables_dir, "job_skill_counts")
    tasks = -(-matrix.count() // JOBS_AT_ONCE)
    return matrix.repartition(tasks, "job_id") if tasks > 1 else matrix


def _clean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.clean_counts(_count_matrix(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.scale_per_mille(FE.filter_by_total(_clean_matrix(spark, tables_dir)))


def count_matrix_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The count matrix as integers; jobs with an unreadable cell are listed in the table ``rejects`` below ``out_dir``."""
    count_matrix_rejects_job(spark, tables_dir, out_dir)
    return _clean_matrix(spark, tables_dir)


def count_matrix_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Jobs with an unreadable cell, the first such cell and their number, written as the table ``rejects``."""
    rejects = FE.count_rejects(_count_matrix(spark, tables_dir))
    return stored(rejects, f"{out_dir or scratch_path(spark, 'count-matrix')}/rejects")


def count_matrix_csv_read_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The count matrix as loaded from the CSV files ``counts`` below ``out_dir``, whose headers name the skills."""
    path = f"{out_dir or scratch_path(spark, 'count-matrix')}/counts"
    terms = skill_terms(read_table(spark, tables_dir, "skill_vocabulary"))
    write_count_matrix(read_table(spark, tables_dir, "job_skill_counts"), terms, path)
    return read_count_matrix(spark, path, terms)


def count_matrix_row_filter_job(spark: SparkSession, tables_dir: str, threshold: int = FE.DEFAULT_MIN_TOTAL) -> DataFrame:
    return FE.filter_by_total(_clean_matrix(spark, tables_dir), threshold).select("job_id", "total")


def job_feature_vectors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each job's skill mix in parts per thousand, also written as the CSV matrix ``features`` below ``out_dir``."""
    features = _features(spark, tables_dir)
    model_files.write_feature_matrix(features, f"{out_dir or scratch_path(spark, 'feature-matrix')}/features", vocabulary_size(spark, tables_dir))
    return features


def vocabulary_size(spark: SparkSession, tables_dir: str) -> int:
    """Number of vocabulary positions (one aggregate value)."""
    return int(read_table(spark, tables_dir, "skill_vocabulary").agg(F.max("pos")).first()[0]) + 1


def fixed_centres(spark: SparkSession, tables_dir: str, k: int = FIXED_K) -> np.ndarray:
    return C.lowest_id_centres(_features(spark, tables_dir), k)


def _job_assignments(spark: SparkSession, tables_dir: str, centres: np.ndarray) -> DataFrame:
    feats = _features(spark, tables_dir).select("job_id", "features")
    return C.assign_clusters(feats, centres)


def job_cluster_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job_assignments(spark, tables_dir, fixed_centres(spark, tables_dir)).select("job_id", "cluster", "d2")


def job_cluster_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cluster_cost(_job_assignments(spark, tables_dir, fixed_centres(spark, tables_dir)))


def job_single_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    centre, cost = C.single_cluster(_features(spark, tables_dir))
    return cost.select(F.lit([float(x) for x in centre]).cast("array<double>").alias("center"), "cost")


def profile_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "candidate_profiles").select("profile_id", "skills")
    vocab = read_table(spark, tables_dir, "skill_vocabulary")
    return R.vectorize_profiles(profiles, vocab, vocabulary_size(spark, tables_dir))


def profile_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = C.assign_clusters(profile_vectors_job(spark, tables_dir), fixed_centres(spark, tables_dir))
    return routed.select("profile_id", "cluster", "d2")


def _nearest(spark: SparkSession, tables_dir: str, centres: np.ndarray, assignments: DataFrame, n: int) -> DataFrame:
    routed = C.assign_clusters(profile_vectors_job(spark, tables_dir), centres).select("profile_id", "cluster", "features")
    return R.nearest_in_cluster(routed, assignments.select("job_id", "cluster", "features"), n)


def profile_nearest_jobs_job(spark: SparkSession, tables_dir: str, n: int = RECOMMENDATIONS) -> DataFrame:
    centres = fixed_centres(spark, tables_dir)
    return _nearest(spark, tables_dir, centres, _job_assignments(spark, tables_dir, centres), n)


# ---------------------------------------------------------------- published models


def publish_model(spark: SparkSession, centres: np.ndarray, assigned: DataFrame, out_dir: str) -> None:
    """Write ``centres`` ([v,...] lines) and ``assignments`` (job_id, cluster:[v,...] lines)."""
    model_files.write_centres(C.centres_frame(spark, centres), f"{out_dir}/centres")
    model_files.write_assignments(assigned.select("job_id", "cluster", "features"), f"{out_dir}/assignments")


def recommend_from_published(
    spark: SparkSession, tables_dir: str, model_dir: str, n: int = RECOMMENDATIONS
) -> DataFrame:
    """Score the whole profile table against a published model, with job names."""
    centres, assignments = model_files.read_model(spark, model_dir)
    names = _features(spark, tables_dir).select("job_id", "job_name")
    return R.recommend_jobs(profile_vectors_job(spark, tables_dir), centres, assignments, names, n)


def publish_fixed_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Publish the model whose centres are the jobs with the lowest ids."""
    centres = fixed_centres(spark, tables_dir)
    publish_model(spark, centres, _job_assignments(spark, tables_dir, centres), model_dir)


def profile_job_recommendations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fixed-centre model, then write the table ``recommendations``: five jobs per profile, from the model's files."""
    out_dir = out_dir or scratch_path(spark, "fixed-model")
    publish_fixed_model(spark, tables_dir, out_dir)
    return stored(recommend_from_published(spark, tables_dir, out_dir), f"{out_dir}/recommendations")


def profile_recommendations_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations for the profile table read as a stream, appended to a table as profiles arrive."""
    out_dir = out_dir or scratch_path(spark, "profile-stream")
    publish_fixed_model(spark, tables_dir, f"{out_dir}/model")
    query = start_recommendations(
        read_profiles(spark, stream_path(tables_dir, "candidate_profiles")),
        read_table(spark, tables_dir, "skill_vocabulary"),
        vocabulary_size(spark, tables_dir),
        _features(spark, tables_dir),
        f"{out_dir}/model",
        f"{out_dir}/recommendations",
        f"{out_dir}/checkpoint",
        RECOMMENDATIONS,
        {"availableNow": True},
    )
    run_until_caught_up([query])
    return spark.read.parquet(f"{out_dir}/recommendations").drop("batch_id")


def profile_skill_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten skills that each profile's recommended jobs ask for most and that it lacks."""
    recommended = profile_job_recommendations_job(spark, tables_dir)
    return R.skill_gaps(recommended, _features(spark, tables_dir), profile_vectors_job(spark, tables_dir), read_table(spark, tables_dir, "skill_vocabulary"))


def job_cluster_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size and the ten defining skills of each cluster of the fixed-centre model."""
    assigned = _job_assignments(spark, tables_dir, fixed_centres(spark, tables_dir))
    return C.cluster_profiles(assigned, read_table(spark, tables_dir, "skill_vocabulary"))


def train_and_publish(
    spark: SparkSession, tables_dir: str, out_dir: str, k: int = FITTED_K, max_iter: int = FIT_MAX_ITER, seed: int = DEFAULT_SEED
) -> tuple[C.ClusterModel, DataFrame]:
    """Fit k-means on the feature file, publish centres and assignments, return both.

    ``fit`` tells, as JSON, after how many iterations the fit ended and whether it converged.
    """
    feats = _features(spark, tables_dir)
    dims = vocabulary_size(spark, tables_dir)
    model_files.write_feature_matrix(feats, f"{out_dir}/features", dims)
    matrix = model_files.read_feature_matrix(spark, f"{out_dir}/features", dims).persist()
    try:
        model = C.fit_kmeans(matrix.select("features"), k, max_iter, seed)
        spark.createDataFrame([(k, model.iterations, model.converged)], "k int, iterations int, converged boolean").write.json(f"{out_dir}/fit")
        publish_model(spark, model.centres, C.assign_clusters(matrix.select("job_id", "features"), model.centres), out_dir)
    finally:
        matrix.unpersist()
    published = model_files.read_assignments(spark, f"{out_dir}/assignments")
    return model, published


def job_cluster_training_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out_dir = scratch_path(spark, "job-clusters")
    model, published = train_and_publish(spark, tables_dir, out_dir, seed=seed)
    centres = model.centres
    return C.assign_clusters(published.select("job_id", "features"), centres).select("job_id", "cluster", "d2")


def profile_recommendations_fitted_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out_dir = scratch_path(spark, "fitted-model")
    train_and_publish(spark, tables_dir, out_dir, seed=seed)
    return recommend_from_published(spark, tables_dir, out_dir)


def job_cluster_cost_curve_job(
    spark: SparkSession, tables_dir: str, ks: list[int] | None = None, seed: int = DEFAULT_SEED, out_dir: str | None = None
) -> DataFrame:
    """Clustering cost for each k, also written as the CSV ``cost`` below ``out_dir``."""
    curve = C.cost_curve(_features(spark, tables_dir), ks or CURVE_KS, FIT_MAX_ITER, seed)
    model_files.write_cost_curve(curve, f"{out_dir or scratch_path(spark, 'cost-curve')}/cost")
    return curve


def job_cluster_model_sweep_job(
    spark: SparkSession, tables_dir: str, ks: list[int] | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit every k, write centres/assignments/costs partitioned by k, release the cache."""
    feats = _features(spark, tables_dir).persist()
    out_dir = scratch_path(spark, "model-sweep")
    try:
        models, rows = C.model_sweep(feats, ks or SWEEP_KS, SWEEP_MAX_ITER, seed)
        rows.write.mode("errorifexists").partitionBy("k").parquet(f"{out_dir}/assignments")
        centres = [
            (k, i, [float(x) for x in c]) for k, m in models.items() for i, c in enumerate(m.centres)
        ]
        spark.createDataFrame(centres, "k int, cluster int, center array<double>").write.partitionBy("k").parquet(
            f"{out_dir}/centres"
        )
    finally:
        feats.unpersist()
    return spark.read.parquet(f"{out_dir}/assignments").select("k", "job_id", "job_name", "cluster", "d2", "cost")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNT_MATRIX_CLEANING_SQL = r"""
WITH d AS (
  SELECT job_id, job_name,
         list_transform(counts, lambda x: CASE WHEN regexp_replace(coalesce(x, ''), '[^0-9]', '', 'g') = '' THEN NULL
                                               ELSE TRY_CAST(regexp_replace(x, '[^0-9]', '', 'g') AS BIGINT) END) AS vals
  FROM job_skill_counts
)
SELECT job_id, job_name, vals AS counts, CAST(list_sum(vals) AS BIGINT) AS total
FROM d WHERE list_count(vals) = len(vals)
"""

COUNT_MATRIX_ROW_FILTER_SQL = "SELECT job_id, total FROM (" + COUNT_MATRIX_CLEANING_SQL + ") WHERE total > 100"

JOB_FEATURE_VECTORS_SQL = (
    "SELECT job_id, job_name, list_transform(counts, lambda c: CAST(c AS DOUBLE) / CAST(total AS DOUBLE) * 1000.0) AS features FROM ("
    + COUNT_MATRIX_CLEANING_SQL
    + ") WHERE total > 100"
)

_D2 = "list_sum(list_transform(range(1, len({a}) + 1), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])))"

_CENTRES_CTE = (
    "fv AS (" + JOB_FEATURE_VECTORS_SQL + "), "
    "centres AS (SELECT CAST(row_number() OVER (ORDER BY job_id) - 1 AS INTEGER) AS cluster, features AS center "
    "FROM fv ORDER BY job_id LIMIT 20)"
)

JOB_CLUSTER_ASSIGNMENTS_SQL = (
    "WITH "
    + _CENTRES_CTE
    + ", d AS (SELECT fv.job_id, c.cluster, "
    + _D2.format(a="fv.features", b="c.center")
    + " AS d2 FROM fv, centres c), r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY d2, cluster) AS rn FROM d) "
    "SELECT job_id, cluster, CAST(d2 AS DOUBLE) AS d2 FROM r WHERE rn = 1"
)

JOB_CLUSTER_COST_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS jobs, CAST(coalesce(sum(d2), 0) AS DOUBLE) AS cost FROM (" + JOB_CLUSTER_ASSIGNMENTS_SQL + ")"
)

JOB_SINGLE_CLUSTER_SQL = (
    "WITH fv AS ("
    + JOB_FEATURE_VECTORS_SQL
    + "), e AS (SELECT job_id, unnest(features) AS x, generate_subscripts(features, 1) AS i FROM fv), "
    "m AS (SELECT list(avg_x ORDER BY i) AS center FROM (SELECT i, avg(x) AS avg_x FROM e GROUP BY i)) "
    "SELECT m.center, CAST(sum(" + _D2.format(a="fv.features", b="m.center") + ") AS DOUBLE) AS cost FROM fv, m GROUP BY m.center"
)

PROFILE_VECTORS_SQL = r"""
WITH e AS (
  SELECT profile_id, generate_subscripts(skills, 1) AS lpos, unnest(skills) AS s FROM candidate_profiles
), k AS (
  SELECT e.profile_id, e.lpos, v.pos AS vpos, CAST(coalesce(e.s.value, 0) AS BIGINT) AS val
  FROM e JOIN skill_vocabulary v ON v.skill = e.s.name
), t AS (
  SELECT profile_id, sum(val) AS total FROM k GROUP BY profile_id HAVING sum(val) <> 0
), l AS (
  SELECT profile_id, vpos, arg_max(val, lpos) AS last FROM k GROUP BY profile_id, vpos
), grid AS (
  SELECT t.profile_id, t.total, v.pos FROM t, skill_vocabulary v
)
SELECT g.profile_id,
       list(CAST(coalesce(l.last, 0) AS DOUBLE) / CAST(g.total AS DOUBLE) * 1000.0 ORDER BY g.pos) AS features
FROM grid g LEFT JOIN l ON l.profile_id = g.profile_id AND l.vpos = g.pos
GROUP BY g.profile_id
"""

PROFILE_ROUTES_SQL = (
    "WITH "
    + _CENTRES_CTE
    + ", pv AS ("
    + PROFILE_VECTORS_SQL
    + "), d AS (SELECT pv.profile_id, c.cluster, "
    + _D2.format(a="pv.features", b="c.center")
    + " AS d2 FROM pv, centres c), r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY d2, cluster) AS rn FROM d) "
    "SELECT profile_id, cluster, CAST(d2 AS DOUBLE) AS d2 FROM r WHERE rn = 1"
)

PROFILE_NEAREST_JOBS_SQL = (
    "WITH "
    + _CENTRES_CTE
    + ", ja AS ("
    + JOB_CLUSTER_ASSIGNMENTS_SQL
    + "), pr AS ("
    + PROFILE_ROUTES_SQL
    + "), pv AS ("
    + PROFILE_VECTORS_SQL
    + "), cand AS (SELECT pr.profile_id, fv.job_id, "
    + _D2.format(a="pv.features", b="fv.features")
    + " AS d2 FROM pr JOIN pv USING (profile_id) JOIN ja ON ja.cluster = pr.cluster JOIN fv ON fv.job_id = ja.job_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY d2, job_id) AS rank FROM cand) "
    "SELECT profile_id, CAST(rank AS INTEGER) AS rank, job_id, CAST(d2 AS DOUBLE) AS d2 FROM r WHERE rank <= 5"
)

PROFILE_JOB_RECOMMENDATIONS_SQL = (
    "WITH n AS ("
    + PROFILE_NEAREST_JOBS_SQL
    + "), fv AS ("
    + JOB_FEATURE_VECTORS_SQL
    + "), pr AS ("
    + PROFILE_ROUTES_SQL
    + ") SELECT n.profile_id, n.rank, n.job_id, fv.job_name, pr.cluster, n.d2 "
    "FROM n JOIN fv USING (job_id) JOIN pr USING (profile_id)"
)

PROFILE_RECOMMENDATIONS_STREAM_SQL = PROFILE_JOB_RECOMMENDATIONS_SQL

COUNT_MATRIX_CSV_READ_SQL = "SELECT job_id, job_name, counts FROM job_skill_counts"

COUNT_MATRIX_REJECTS_SQL = r"""
WITH d AS (
  SELECT job_id, job_name, counts,
         list_transform(counts, lambda x: TRY_CAST(regexp_replace(coalesce(x, ''), '[^0-9]', '', 'g') AS BIGINT) IS NULL) AS bad
  FROM job_skill_counts
)
SELECT job_id, job_name, CAST(list_position(bad, true) - 1 AS INTEGER) AS pos, counts[list_position(bad, true)] AS cell,
       CAST(len(list_filter(bad, lambda b: b)) AS INTEGER) AS unreadable
FROM d WHERE list_contains(bad, true)
"""

JOB_CLUSTER_PROFILES_SQL = (
    "WITH a AS ("
    + JOB_CLUSTER_ASSIGNMENTS_SQL
    + "), fv AS ("
    + JOB_FEATURE_VECTORS_SQL
    + "), e AS (SELECT a.cluster, fv.job_id, unnest(fv.features) AS x, generate_subscripts(fv.features, 1) - 1 AS pos FROM a JOIN fv USING (job_id)), "
    "n AS (SELECT cluster, count(*) AS jobs FROM a GROUP BY cluster), "
    "w AS (SELECT cluster, pos, round(avg(x), 6) AS weight FROM e GROUP BY cluster, pos), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY weight DESC, pos) AS rank FROM w WHERE weight > 0) "
    "SELECT r.cluster, n.jobs, CAST(r.rank AS INTEGER) AS rank, v.skill, r.weight FROM r JOIN n USING (cluster) JOIN skill_vocabulary v USING (pos) WHERE r.rank <= 10"
)

PROFILE_SKILL_GAPS_SQL = (
    "WITH rec AS ("
    + PROFILE_JOB_RECOMMENDATIONS_SQL
    + "), fv AS ("
    + JOB_FEATURE_VECTORS_SQL
    + "), pv AS ("
    + PROFILE_VECTORS_SQL
    + "), e AS (SELECT rec.profile_id, unnest(fv.features) AS x, generate_subscripts(fv.features, 1) - 1 AS pos FROM rec JOIN fv USING (job_id)), "
    "g AS (SELECT profile_id, pos, round(avg(x), 6) AS demand, count(*) FILTER (WHERE x > 0) AS jobs FROM e GROUP BY ALL), "
    "r AS (SELECT g.*, row_number() OVER (PARTITION BY profile_id ORDER BY demand DESC, pos) AS rank FROM g JOIN pv USING (profile_id) WHERE demand > 0 AND NOT pv.features[pos + 1] > 0) "
    "SELECT profile_id, CAST(rank AS INTEGER) AS rank, skill, demand, CAST(jobs AS INTEGER) AS jobs FROM r JOIN skill_vocabulary USING (pos) WHERE rank <= 10"
)
