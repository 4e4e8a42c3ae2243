"""Communities, title matrices, compacted counters and streamed recommendations. All rows are made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from jobpulse.functions.hashing import name_id
from jobpulse.operators import communities as CO
from jobpulse.operators import skills as S
from jobpulse.plans import cluster_jobs, market_jobs, skill_jobs
from jobpulse.streaming import counter_store as CS
from jobpulse.streaming import demand_stream, recommendation_stream


def test_planted_communities_are_found_despite_a_hub(spark):
    pick = random.Random(1)
    edges = [(a, b, pick.randint(20, 40) if a % 3 == b % 3 else pick.randint(1, 3)) for b in range(30) for a in range(b)]
    edges += [(a, 99, 50) for a in range(30)]  # a skill that all postings name
    found = {r["id"]: r["community"] for r in CO.communities(spark.createDataFrame(edges, "src long, dst long, weight long")).collect()}
    assert {i: found[i] for i in range(30)} == {i: i % 3 for i in range(30)}
    assert found[99] in (0, 1, 2)


def test_a_graph_without_edges_has_no_community(spark):
    assert CO.communities(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0


def line(code, title, skills, classes="a"):
    fields = [code, "c", "d", "2", "e", classes, "s", "i", "w", title, skills, "b", "110101", "x", "r", "5000-7000", "h", "本科", "k"]
    return ",".join([*fields, "u"])


def lines_of(spark, values):
    rows = [("f.csv", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:1], "file_name string, line_no int, value string").withColumn("arrived_at", F.lit("2026-03-02").cast("timestamp"))


def test_title_matrix_counts_postings_and_feeds_the_clustering(spark, scratch_dir):
    lines_of(spark, [line("1", "dev", "java;sql;java"), line("2", "dev", "java;Java; sql"), line("3", " ", "java"), line("4", "", "other"), "junk"]).write.parquet(f"{scratch_dir}/posting_lines.parquet")
    spark.createDataFrame([(0, "sql"), (1, "java"), (2, "go")], "pos int, skill string").write.parquet(f"{scratch_dir}/skill_vocabulary.parquet")
    got = {r["job_name"]: (r["postings"], r["counts"], r["total"]) for r in market_jobs.job_skill_matrix_build_job(spark, scratch_dir, scratch_dir).collect()}
    assert got == {"dev": (2, [1, 2, 0], 3), "": (1, [0, 0, 0], 0)}
    cleaned = cluster_jobs.count_matrix_cleaning_job(spark, scratch_dir, f"{scratch_dir}/clean").collect()
    assert {r["job_name"]: r["counts"] for r in cleaned} == {"dev": [1, 2, 0], "": [0, 0, 0]}


def test_skill_names_come_back_from_csv(spark, scratch_dir):
    names = ["", 'a "b"', " c ", "d\\e", "f\r\ng", "h\ni", "语言", "a,b", "A"]
    vertices = spark.createDataFrame([(n,) for n in names], "name string").select(name_id(F.col("name")).alias("id"), "name")
    ids = sorted(r["id"] for r in vertices.collect())
    described = S.describe_edges(spark.createDataFrame([(a, b, 7) for b in ids for a in ids if a < b], "src long, dst long, weight long"), vertices)
    skill_jobs.export_graph(described, scratch_dir)
    from jobpulse.sources.graph_files import read_edge_csv, read_vertex_csv

    assert sorted(r["name"] for r in read_vertex_csv(spark, f"{scratch_dir}/vertices").collect()) == sorted(names)
    assert read_edge_csv(spark, f"{scratch_dir}/edges").count() == len(ids) * (len(ids) - 1) // 2


BATCHES = [(b, "city_count", k, b * 10 + len(k), *[b] * 8) for b in (1, 2, 5) for k in ("", "a", " a", "z") if (b + len(k)) % 3]


def test_compaction_in_steps_equals_all_at_once(spark, scratch_dir):
    schema = "batch_id long, metric string, type string, count long, " + ", ".join(f"salary{i}_count long" for i in range(1, 9))
    rows = spark.createDataFrame(BATCHES + BATCHES[:3], schema)
    everything = lambda name: sorted(map(str, CS.read_totals(spark, f"{scratch_dir}/{name}").collect()))
    assert everything("steps") == []
    CS.compact(spark, rows, f"{scratch_dir}/once")
    CS.compact(spark, rows.where("batch_id = 2"), f"{scratch_dir}/steps")
    during = CS.read_totals(spark, f"{scratch_dir}/steps")
    before = sorted(map(str, during.collect()))
    CS.compact(spark, rows.where("batch_id != 2"), f"{scratch_dir}/steps")
    assert everything("steps") == everything("once") and len(everything("once")) == len({r[2] for r in BATCHES})
    assert sorted(map(str, during.collect())) == before  # a reader that began earlier still has its rows
    assert CS.compact(spark, rows, f"{scratch_dir}/steps") == 3 and everything("steps") == everything("once")
    # a version that was never completed is not read
    os.makedirs(f"{scratch_dir}/steps/version-4")
    assert everything("steps") == everything("once")
    later = (9, "city_count", "a", 1, *[0] * 8)
    store = spark.createDataFrame([*BATCHES, later], schema)
    store.drop("metric").write.partitionBy("batch_id").parquet(f"{scratch_dir}/store/city_count")
    now = {r["type"]: r["count"] for r in CS.current_totals(spark, f"{scratch_dir}/store", f"{scratch_dir}/steps", ("city_count",)).collect()}
    assert now["a"] == 1 and len(now) == len(everything("once"))


def test_streamed_recommendations_equal_the_batch_after_a_restart(spark, sf0001, scratch_dir):
    want = sorted(map(str, cluster_jobs.profile_job_recommendations_job(spark, sf0001).collect()))
    profiles = spark.read.parquet(f"{sf0001}/candidate_profiles.parquet")
    cluster_jobs.publish_fixed_model(spark, sf0001, f"{scratch_dir}/model")
    vocabulary = spark.read.parquet(f"{sf0001}/skill_vocabulary.parquet")
    names = cluster_jobs.job_feature_vectors_job(spark, sf0001)
    for wave in (0, 1):
        # the second wave delivers a part of the first one again
        profiles.where(F.col("profile_id") % 3 >= wave).where((F.col("profile_id") % 2 == wave) | (F.col("profile_id") % 5 == 0)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        query = recommendation_stream.start_recommendations(
            recommendation_stream.read_profiles(spark, f"{scratch_dir}/in", 1), vocabulary, vocabulary.count(), names, f"{scratch_dir}/model", f"{scratch_dir}/out", f"{scratch_dir}/state", trigger={"availableNow": True}
        )
        demand_stream.run_until_caught_up([query])
    asked = {r["profile_id"] for r in spark.read.parquet(f"{scratch_dir}/in").collect()}
    got = spark.read.parquet(f"{scratch_dir}/out").drop("batch_id").collect()
    assert got and sorted(map(str, got)) == [row for row in want if int(row.split("profile_id=")[1].split(",")[0]) in asked]
