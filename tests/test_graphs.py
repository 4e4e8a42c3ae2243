"""Skill graph and property-graph operators on small built graphs."""

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.hashing import name_id
from jobpulse.operators import graph as G
from jobpulse.operators import skills as S
from jobpulse.operators.paths import PathsDidNotConverge, longest_paths


def sets_df(spark, sets):
    rows = [("f", i, sorted(set(s))) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "file_name string, line_no int, skills array<string>")


def test_cooccurrence_graph_of_four_lines(spark):
    sets = sets_df(spark, [["java", "sql", "java"], ["java", "sql", "web"], ["linux"], []])
    vertices = S.skill_vertices(sets)
    ids = {r["name"]: r["id"] for r in vertices.collect()}
    assert set(ids) == {"java", "sql", "web", "linux"}
    edges = {(r["src"], r["dst"]): r["weight"] for r in S.cooccurrence_edges(sets).collect()}
    pair = lambda a, b: (min(ids[a], ids[b]), max(ids[a], ids[b]))
    assert edges == {pair("java", "sql"): 2, pair("java", "web"): 1, pair("sql", "web"): 1}
    total = S.pair_total(sets).first()
    assert (total["pairs"], total["lines_with_pairs"], total["max_set"]) == (4, 2, 3)
    described = S.describe_edges(S.cooccurrence_edges(sets), vertices).collect()
    assert "linux" not in {r["src_name"] for r in described} | {r["dst_name"] for r in described}
    heavy = S.weight_subgraph(S.cooccurrence_edges(sets), vertices, 1).collect()
    assert [(r["src_name"], r["dst_name"], r["src_degree"], r["dst_degree"]) for r in heavy] in (
        [("java", "sql", 1, 1)],
        [("sql", "java", 1, 1)],
    )


def test_subgraph_laws_on_random_sets(spark):
    import random

    rnd = random.Random(7)
    words = [f"s{i}" for i in range(15)]
    sets = sets_df(spark, [rnd.sample(words, rnd.randint(0, 6)) for _ in range(300)])
    edges = S.cooccurrence_edges(sets).persist()
    vertices = S.skill_vertices(sets)
    total = S.pair_total(sets).first()["pairs"]
    assert edges.agg(F.sum("weight")).first()[0] == total
    deg = S.degrees(edges)
    assert deg.agg(F.sum("degree")).first()[0] == 2 * edges.count()
    sizes = {r["threshold"]: r for r in S.threshold_sizes(edges, [0, 20, 40, 10_000]).collect()}
    assert sizes[10_000]["edges"] == 0 and sizes[10_000]["vertices"] == 0
    assert sizes[0]["edges"] >= sizes[20]["edges"] >= sizes[40]["edges"]
    sweep = S.weight_sweep(edges, vertices, [20, 40])
    low = {(r["src"], r["dst"]) for r in sweep.where("threshold = 20").collect()}
    high = {(r["src"], r["dst"]) for r in sweep.where("threshold = 40").collect()}
    assert high <= low
    top = S.top_edges_subgraph(edges, vertices, 3).collect()
    ends = {r["src"] for r in top} | {r["dst"] for r in top}
    assert len(ends) <= 6 and len(top) >= 3
    edges.unpersist()


def test_incident_subgraph_keeps_edges_touching_seeds(spark):
    sets = sets_df(spark, [["a", "b"], ["b", "c"], ["c", "d"]])
    vertices = S.skill_vertices(sets)
    seeds = spark.createDataFrame([("b",), ("zzz",)], "name string")
    got = {tuple(sorted((r["src_name"], r["dst_name"]))) for r in S.incident_subgraph(S.cooccurrence_edges(sets), vertices, seeds).collect()}
    assert got == {("a", "b"), ("b", "c")}
    exported = {r["name"]: r["degree"] for r in S.vertices_with_degree(vertices, S.incident_subgraph(S.cooccurrence_edges(sets), vertices, seeds)).collect()}
    assert exported == {"a": 1, "b": 2, "c": 1, "d": 0}


# Made up for these tests: who lent a book to whom, and for how many weeks.
READERS = [(11, "Noor", 31), (12, "Ivo", 24), (13, "Maud", 58), (14, "Kemal", 45), (15, "Ines", 37), (16, "Tove", 62), (17, "Pia", 29)]
LOANS = [(13, 11, 4), (13, 12, 6), (13, 14, 1), (13, 15, 2), (11, 12, 1), (11, 14, 9), (12, 15, 3), (16, 13, 5), (16, 14, 1), (15, 17, 8), (17, 14, 2)]


@pytest.fixture
def readers(spark):
    nodes = spark.createDataFrame(READERS, "member_id long, name string, age int")
    edges = spark.createDataFrame(LOANS, "src long, dst long, weight long")
    return G.build_graph(nodes, edges, "member_id", ["name", "age"])


def test_reader_degrees_and_oldest_lender(readers):
    deg = {r["member_id"]: (r["in_degree"], r["out_degree"]) for r in G.attach_degrees(readers).collect()}
    assert deg == {11: (1, 2), 12: (2, 1), 13: (1, 4), 14: (4, 0), 15: (2, 1), 16: (0, 2), 17: (1, 1)}
    oldest = {r["member_id"]: r["referrer_name"] for r in G.aggregate_neighbors_max(readers, "age", ["name", "age"]).collect()}
    assert oldest == {11: "Maud", 12: "Maud", 13: "Tove", 14: "Tove", 15: "Maud", 16: None, 17: "Ines"}
    best = {r["direction"]: (r["member_id"], r["degree"]) for r in G.max_degree_vertices(readers).collect()}
    assert best == {"out": (13, 4), "total": (13, 5), "in": (14, 4)}
    assert [r["member_id"] for r in G.balanced_vertices(readers).collect()] == [17]


def test_reader_filters(readers):
    assert sorted(r["member_id"] for r in G.filter_vertices(readers, F.col("age") > 40).collect()) == [13, 14, 16]
    heavy = sorted((r["src"], r["dst"]) for r in G.filter_edges(readers, F.col("weight") > 5).collect())
    assert heavy == [(11, 14), (13, 12), (15, 17)]
    induced = sorted((r["src"], r["dst"]) for r in G.induced_edges(readers, F.col("age") >= 30).collect())
    assert induced == [(11, 14), (13, 11), (13, 14), (13, 15), (16, 13), (16, 14)]
    trip = G.triplets(readers, ["name"], F.col("weight") > 5).collect()
    assert sorted((r["src_name"], r["dst_name"]) for r in trip) == [("Ines", "Pia"), ("Maud", "Ivo"), ("Noor", "Kemal")]


def test_reader_longest_paths(readers):
    ids = readers.vertices.select(F.col("member_id").alias("id"))
    weighted = {r["id"]: (r["distance"], r["origin"]) for r in longest_paths(ids, readers.edges, F.col("weight") + 1).collect()}
    assert weighted == {11: (11, 16), 12: (13, 16), 13: (6, 16), 14: (29, 16), 15: (17, 16), 16: (0, 16), 17: (26, 16)}
    hops = {r["id"]: r["hops"] for r in longest_paths(ids, readers.edges, F.lit(1)).collect()}
    assert hops == {16: 0, 13: 1, 11: 2, 12: 3, 15: 4, 17: 5, 14: 6}



def test_cycle_makes_paths_fail(spark, readers):
    edges = readers.edges.unionByName(spark.createDataFrame([(14, 16, 1)], "src long, dst long, weight long"))
    ids = readers.vertices.select(F.col("member_id").alias("id"))
    with pytest.raises(PathsDidNotConverge):
        longest_paths(ids, edges, F.col("weight") + 1, max_iter=12).collect()


def test_unlisted_endpoints_and_duplicate_rows(spark):
    nodes = spark.createDataFrame(
        [(1, "b", 30), (1, "B", 30), (1, None, 40), (2, "x", None)], "member_id long, name string, age int"
    )
    edges = spark.createDataFrame([(1, 9, 1), (1, 9, 1), (2, 9, 3)], "src long, dst long, weight long")
    g = G.build_graph(nodes, edges, "member_id", ["name", "age"])
    got = {r["member_id"]: (r["name"], r["age"], r["listed"]) for r in g.vertices.collect()}
    assert got == {1: (None, 40, True), 2: ("x", None, True), 9: (None, None, False)}
    deg = {r["member_id"]: (r["in_degree"], r["out_degree"]) for r in G.attach_degrees(g).collect()}
    assert deg == {1: (0, 2), 2: (0, 1), 9: (3, 0)}


def test_canonical_edges_order_endpoints(spark):
    edges = spark.createDataFrame([(5, 2, 1), (2, 5, 1), (3, 3, 2)], "src long, dst long, weight long")
    got = sorted((r["src"], r["dst"]) for r in G.canonicalize_edges(edges).collect())
    assert got == [(2, 5), (2, 5), (3, 3)]


def test_name_id_orients_edges_by_signed_id(spark):
    sets = sets_df(spark, [["java", "web"]])
    e = S.cooccurrence_edges(sets).first()
    ids = {r["v"]: r["id"] for r in spark.createDataFrame([("java",), ("web",)], "v string").select("v", name_id("v").alias("id")).collect()}
    assert (e["src"], e["dst"]) == (ids["java"], ids["web"])


def brute_force_longest(vertex_ids, edges, cost):
    """Topological-order DP over (distance, hops, origin), best = max distance, max hops, min origin."""
    out_edges, indeg = {}, {v: 0 for v in vertex_ids}
    for s, d, w in edges:
        out_edges.setdefault(s, []).append((d, cost(w)))
        indeg[d] += 1
    best = {v: (0, 0, v) for v in vertex_ids}
    ready = [v for v, k in indeg.items() if k == 0]
    seen = 0
    while ready:
        v = ready.pop()
        seen += 1
        dist, hops, origin = best[v]
        for d, c in out_edges.get(v, []):
            cand = (dist + c, hops + 1, origin)
            cur = best[d]
            if (cand[0], cand[1], -cand[2]) > (cur[0], cur[1], -cur[2]):
                best[d] = cand
            indeg[d] -= 1
            if indeg[d] == 0:
                ready.append(d)
    return best if seen == len(vertex_ids) else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_member_paths_equal_brute_force(spark, scale):
    import os

    from table_folders import data_root
    from jobpulse.plans import member_jobs

    tables = os.path.join(data_root(), scale)
    ids = [r[0] for r in member_jobs.member_graph_build_job(spark, tables).select("member_id").collect()]
    edges = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "referral_edges.parquet")).select("src", "dst", "weight").collect()]
    weighted = brute_force_longest(ids, edges, lambda w: w + 1)
    hops = brute_force_longest(ids, edges, lambda w: 1)
    if weighted is None:
        with pytest.raises(PathsDidNotConverge):
            member_jobs.member_longest_hop_paths_job(spark, tables).collect()
        return
    got = {r[0]: tuple(r[1:]) for r in member_jobs.member_longest_weighted_paths_job(spark, tables).collect()}
    assert got == weighted
    got_hops = {r[0]: tuple(r[1:]) for r in member_jobs.member_longest_hop_paths_job(spark, tables).collect()}
    assert got_hops == {v: (h, o) for v, (_, h, o) in hops.items()}
