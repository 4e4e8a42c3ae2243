"""Count cleaning, per-mille vectors, k-means and recommendations on built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse.operators import clustering as C
from jobpulse.operators import features as FE
from jobpulse.operators import many_fits as M
from jobpulse.operators import recommend as R
from jobpulse.plans import cluster_jobs


def test_cells_are_stripped_to_digits(spark):
    matrix = spark.createDataFrame(
        [(1, "a", [" 12", "-3", "1.5", "+4", "7 "]), (2, "b", ["1", "abc", "2", "N/A", "3"]), (3, "c", ["1", "", "2", "3", "4"]), (4, "d", ["٣", "1", "1", "1", "1"])],
        "job_id long, job_name string, counts array<string>",
    )
    clean = {r["job_id"]: (r["counts"], r["total"]) for r in FE.clean_counts(matrix).collect()}
    assert clean == {1: ([12, 3, 15, 4, 7], 41)}
    rejects = {r["job_id"]: r["pos"] for r in FE.count_rejects(matrix).collect()}
    assert rejects == {2: 1, 3: 1, 4: 0}


def test_row_filter_and_scaling(spark):
    cleaned = spark.createDataFrame(
        [(1, "a", [50, 50, 0], 100), (2, "b", [1, 100, 0], 101), (3, "c", [1, 3, 0], 4), (4, "d", [0, 0, 0], 0)],
        "job_id long, job_name string, counts array<bigint>, total bigint",
    )
    assert sorted(r["job_id"] for r in FE.filter_by_total(cleaned).collect()) == [2]
    feats = {r["job_id"]: r["features"] for r in FE.scale_per_mille(cleaned).collect()}
    assert feats[3] == [250.0, 750.0, 0.0]
    assert 4 not in feats
    assert abs(sum(feats[2]) - 1000.0) < 1e-9


JOBS = [(0, "j0", [1000.0, 0.0]), (1, "j1", [800.0, 200.0]), (2, "j2", [500.0, 500.0]), (3, "j3", [100.0, 900.0])]
CENTRES = np.array([[900.0, 100.0], [300.0, 700.0]])


def jobs_df(spark):
    return spark.createDataFrame(JOBS, "job_id long, job_name string, features array<double>")


def test_cells_are_parsed_once_for_each_job(spark):
    matrix = spark.createDataFrame([(1, "a", ["150", "50"])], "job_id long, job_name string, counts array<string>")
    features = FE.scale_per_mille(FE.filter_by_total(FE.clean_counts(matrix)))
    assert features._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_the_count_matrix_is_spread_by_its_jobs(spark, scratch_dir, monkeypatch):
    rows = [(i, f"job {i}", [str(100 + i), "50"]) for i in range(10)]
    spark.createDataFrame(rows, "job_id long, job_name string, counts array<string>").coalesce(1).write.parquet(f"{scratch_dir}/job_skill_counts.parquet")
    monkeypatch.setattr(cluster_jobs, "JOBS_AT_ONCE", 3)
    cleaned = cluster_jobs._clean_matrix(spark, scratch_dir)
    assert cleaned.rdd.getNumPartitions() == 4
    assert sorted((r["job_id"], r["counts"]) for r in cleaned.collect()) == [(i, [100 + i, 50]) for i in range(10)]


def test_fixed_centre_assignment_and_cost(spark):
    assigned = C.assign_clusters(jobs_df(spark), CENTRES)
    got = {r["job_id"]: r["cluster"] for r in assigned.collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1}
    assert C.cluster_cost(assigned).first()["cost"] == pytest.approx(200_000.0)


def test_single_cluster_is_the_mean(spark):
    centre, cost = C.single_cluster(jobs_df(spark))
    assert np.allclose(centre, [600.0, 400.0])
    assert cost.first()["cost"] == pytest.approx(920_000.0)


def test_ties_go_to_the_lower_cluster(spark):
    pts = spark.createDataFrame([(0, [0.0, 0.0])], "job_id long, features array<double>")
    got = C.assign_clusters(pts, np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]])).first()
    assert got["cluster"] == 0 and got["d2"] == 1.0


def test_profiles_vectorise_with_last_rating_and_full_divisor(spark):
    vocab = spark.createDataFrame([(0, "a"), (1, "b")], "pos int, skill string")
    profiles = spark.createDataFrame(
        [
            (1, [("a", 2), ("b", 4), ("a", 4)]),
            (2, [("A", 3), (" b", 1)]),
            (3, None),
            (4, [("a", 0), ("b", None)]),
            (5, [("b", None), ("a", 5)]),
            (6, []),
        ],
        "profile_id long, skills array<struct<name:string,value:int>>",
    )
    got = {r["profile_id"]: r["features"] for r in R.vectorize_profiles(profiles, vocab, 2).collect()}
    assert got == {1: [400.0, 400.0], 5: [1000.0, 0.0]}


def test_nearest_jobs_stay_inside_the_routed_cluster(spark):
    jobs = C.assign_clusters(jobs_df(spark).select("job_id", "features"), CENTRES)
    prof = spark.createDataFrame([(7, [600.0, 400.0])], "profile_id long, features array<double>")
    routed = C.assign_clusters(prof, CENTRES)
    assert routed.first()["cluster"] == 0
    got = [(r["rank"], r["job_id"], r["d2"]) for r in R.nearest_in_cluster(routed, jobs, 5).orderBy("rank").collect()]
    assert got == [(1, 1, 80_000.0), (2, 0, 320_000.0)]


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    jobs = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.integers(0, 5, 4)]) for i in range(120)]
    profs = [(100 + i, int(rng.integers(0, 3)), [float(x) for x in rng.integers(0, 5, 4)]) for i in range(40)]
    jdf = spark.createDataFrame(jobs, "job_id long, cluster int, features array<double>")
    pdf = spark.createDataFrame(profs, "profile_id long, cluster int, features array<double>")
    got = {(r["profile_id"], r["rank"]): (r["job_id"], r["d2"]) for r in R.nearest_in_cluster(pdf, jdf, 5, rows_per_block=7).collect()}
    want = {}
    for pid, c, pf in profs:
        cand = sorted((float(np.sum((np.array(pf) - np.array(jf)) ** 2)), jid) for jid, jc, jf in jobs if jc == c)
        for rank, (d2, jid) in enumerate(cand[:5], start=1):
            want[(pid, rank)] = (jid, d2)
    assert got == want


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [100.0, 0.0], [0.0, 100.0]])
    rows = [(i, [float(x) for x in centres[i % 3] + rng.normal(0, 1, 2)]) for i in range(90)]
    feats = spark.createDataFrame(rows, "job_id long, features array<double>")
    model = C.fit_kmeans(feats, 3, 50, seed=5)
    assert model.converged
    found = sorted(tuple(np.round(c, -1)) for c in model.centres)
    assert found == sorted(tuple(c) for c in centres)
    assigned = C.assign_clusters(feats, model.centres).collect()
    groups = {}
    for r in assigned:
        groups.setdefault(r["cluster"], set()).add(r["job_id"] % 3)
    assert all(len(v) == 1 for v in groups.values()) and len(groups) == 3


def test_kmeans_with_more_clusters_than_vectors_costs_zero(spark):
    feats = spark.createDataFrame([(i, [float(i % 4), 0.0]) for i in range(12)], "job_id long, features array<double>")
    curve = {r["k"]: r["cost"] for r in C.cost_curve(feats, [1, 2, 4, 9], max_iter=20, seed=1).collect()}
    assert curve[4] == pytest.approx(0.0) and curve[9] == pytest.approx(0.0)
    assert curve[1] == pytest.approx(15.0)
    assert curve[2] <= curve[1]


def test_few_distinct_vectors_counts_exactly(spark):
    from jobpulse.operators.clustering import few_distinct_vectors

    rows = [([1.0, 2.0],)] * 5 + [([0.0, 0.5],)] * 3 + [([1.0, 2.0000001],)]
    df = spark.createDataFrame(rows, "features array<double>").repartition(3)
    assert few_distinct_vectors(df, 3) == [(0.0, 0.5), (1.0, 2.0), (1.0, 2.0000001)]
    assert few_distinct_vectors(df, 2) is None
    assert few_distinct_vectors(df, 50) == [(0.0, 0.5), (1.0, 2.0), (1.0, 2.0000001)]


def test_jobs_and_profiles_without_any_count_do_not_stop_the_gaps(spark):
    matrix = spark.createDataFrame(
        [(1, "a", ["150", "50"]), (2, "b", ["0", "0"])], "job_id long, job_name string, counts array<string>"
    )
    features = FE.scale_per_mille(FE.filter_by_total(FE.clean_counts(matrix)))
    vocab = spark.createDataFrame([(0, "x"), (1, "y")], "pos int, skill string")
    profiles = spark.createDataFrame([(7, [("x", 3)]), (8, [("x", 0)])], "profile_id long, skills array<struct<name:string,value:int>>")
    recommended = spark.createDataFrame([(7, 1)], "profile_id long, job_id long")
    gaps = R.skill_gaps(recommended, features, R.vectorize_profiles(profiles, vocab, 2), vocab)
    assert [tuple(r) for r in gaps.collect()] == [(7, 1, "y", 250.0, 1)]


def test_nearest_jobs_equal_a_plain_search_with_copies_and_near_ties(spark):
    rng = np.random.default_rng(5)
    jobs = np.round(rng.random((90, 6)) * 1000, 1)
    jobs[30:60] = jobs[7]  # more copies than are asked for
    jobs[60] = jobs[7] + 1e-7
    profiles = np.vstack([np.round(rng.random((40, 6)) * 1000, 1), jobs[7:8]])
    rows = lambda m, name: spark.createDataFrame([(i, i % 2 if name == "p" and i < 40 else 0, v.tolist()) for i, v in enumerate(m)], f"{'job_id' if name == 'j' else 'profile_id'} long, cluster int, features array<double>")
    got = R.nearest_in_cluster(rows(profiles, "p"), rows(jobs, "j"), 5, rows_per_block=20)
    exact = ((profiles[:, None, :] - jobs[None]) ** 2).sum(axis=2)
    plain = {(p, r + 1): int(j) for p in range(41) if p % 2 == 0 or p == 40 for r, j in enumerate(np.lexsort((np.arange(90), exact[p]))[:5])}
    assert {(r["profile_id"], r["rank"]): r["job_id"] for r in got.collect()} == plain


def test_each_pair_of_blocks_can_have_a_task_of_its_own(spark):
    vectors = lambda key: spark.range(40).select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.array(F.col("id").cast("double")).alias("features"))
    ranked = R.nearest_in_cluster(vectors("profile_id"), vectors("job_id"), 2, rows_per_block=10)
    assert "REPARTITION_BY_NUM, [plan_id" in ranked._jdf.queryExecution().toString() and ", 16), REPARTITION_BY_NUM" in ranked._jdf.queryExecution().toString()


def test_more_models_need_no_more_passes_over_the_jobs(spark):
    rng = np.random.default_rng(2)
    feats = spark.createDataFrame([(v.tolist(),) for v in rng.random((200, 5)) * 1000], "features array<double>")
    jobs_run = lambda: spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    needed = []
    for ks in ([2, 12], list(range(2, 13))):
        before = jobs_run()
        assert C.cost_curve(feats, ks, max_iter=4, seed=1).count() == len(ks)
        needed.append(jobs_run() - before)
    assert needed[1] <= needed[0] + 4  # a round for all models is one job


def test_models_fitted_together_are_each_settled(spark, monkeypatch):
    monkeypatch.setattr(M, "FRESH_EVERY", 4)  # clusters are found anew within the fit, too
    points = np.random.default_rng(4).random((400, 6)) * 1000
    feats = spark.createDataFrame([(v.tolist(),) for v in points], "features array<double>")
    models = M.fit_together(feats, [2, 7, 20], 200, seed=3)
    for k, (centres, rounds, converged) in models.items():
        assert converged and rounds > 1 and centres.shape == (k, 6)
        cluster = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        assert np.allclose(centres, [points[cluster == c].mean(axis=0) for c in range(k)], atol=0.01)


def test_gaps_are_never_too_wide():
    rng = np.random.default_rng(6)
    points, centres = (rng.random((300, 8)) * 1000).astype(np.float32), rng.random((9, 8)) * 1000
    centres[5] = centres[2]  # ties go to the lower number
    cluster, gap = M.nearest_and_gap(points, M.squared_lengths(points), centres)
    apart = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    assert (cluster == apart.argmin(axis=1)).all()
    two = np.sort(apart, axis=1)[:, :2]
    assert (gap <= two[:, 1] - two[:, 0]).all() and np.allclose(gap, two[:, 1] - two[:, 0], atol=0.1)
