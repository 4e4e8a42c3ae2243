"""Member referral network jobs.

The network is a directed graph: members are vertices, every referral row is an
edge ``src -> dst`` (parallel edges and exact copies included). The vertex table
holds every id seen anywhere, attributes taken from the member's smallest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import graph as G
from jobpulse.operators.paths import longest_paths
from jobpulse.session import scratch_path
from jobpulse.sources.graph_files import read_graph_csv, write_rows_csv
from jobpulse.sources.tables import read_table

MEMBER_ATTRIBUTES = ["name", "age", "joined_at", "city_code"]
VERTEX_SCHEMA = "member_id bigint, name string, age int, joined_at timestamp, city_code string"
EDGE_SCHEMA = "src bigint, dst bigint, weight bigint, created_at timestamp"
HEAVY_WEIGHT = 5
SENIOR_AGE = 30
DEFAULT_MAX_ITER = 100


def member_graph(spark: SparkSession, tables_dir: str) -> G.Graph:
    nodes = read_table(spark, tables_dir, "member_nodes").select("member_id", *MEMBER_ATTRIBUTES)
    edges = read_table(spark, tables_dir, "referral_edges").select("src", "dst", "weight", "created_at")
    return G.build_graph(nodes, edges, "member_id", MEMBER_ATTRIBUTES)


def member_graph_build_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The network's vertices, built from the CSV files ``vertices`` and ``edges`` that are written below ``out_dir``."""
    folder = out_dir or scratch_path(spark, "member-graph")
    paths = [f"{folder}/vertices", f"{folder}/edges"]
    write_rows_csv(read_table(spark, tables_dir, "member_nodes").select("member_id", *MEMBER_ATTRIBUTES), paths[0])
    write_rows_csv(read_table(spark, tables_dir, "referral_edges").select("src", "dst", "weight", "created_at"), paths[1])
    nodes, edges = read_graph_csv(spark, *paths, VERTEX_SCHEMA, EDGE_SCHEMA)
    return G.build_graph(nodes, edges, "member_id", MEMBER_ATTRIBUTES).vertices


def member_canonical_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = read_table(spark, tables_dir, "referral_edges").select("src", "dst", "weight", "created_at")
    return G.canonicalize_edges(edges)


def member_triplets_job(spark: SparkSession, tables_dir: str, min_weight: int = HEAVY_WEIGHT) -> DataFrame:
    g = member_graph(spark, tables_dir)
    t = G.triplets(g, ["name", "age"], F.col("weight") > min_weight)
    return t.select("src", "dst", "weight", "src_name", "src_age", "dst_name", "dst_age")


def member_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.attach_degrees(member_graph(spark, tables_dir)).select("member_id", "name", "in_degree", "out_degree")


def member_oldest_referrer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = member_graph(spark, tables_dir)
    return G.aggregate_neighbors_max(g, "age", ["name", "age"])


def members_over_30_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = member_graph(spark, tables_dir)
    return G.filter_vertices(g, F.col("age") > SENIOR_AGE).select("member_id", "name", "age")


def heavy_referrals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = read_table(spark, tables_dir, "referral_edges").select("src", "dst", "weight", "created_at")
    return edges.where(F.col("weight") > HEAVY_WEIGHT)


def member_induced_subgraph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = member_graph(spark, tables_dir)
    return G.induced_edges(g, F.col("age") >= SENIOR_AGE)


def member_vertices_mapped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deg = G.attach_degrees(member_graph(spark, tables_dir))
    return deg.select("member_id", "name", (F.col("age") + 10).alias("age_plus_10"), "in_degree", "out_degree")


def referral_edges_mapped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = read_table(spark, tables_dir, "referral_edges")
    return edges.select("src", "dst", (F.col("weight") * 2).alias("weight2"), "created_at")


def member_max_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.max_degree_vertices(member_graph(spark, tables_dir)).select("direction", "member_id", "degree")


def member_balanced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.balanced_vertices(member_graph(spark, tables_dir))


def member_longest_weighted_paths_job(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Costliest chain ending at each member; an edge costs weight + 1."""
    g = member_graph(spark, tables_dir)
    ids = g.vertices.select(F.col("member_id").alias("id"))
    best = longest_paths(ids, g.edges, F.col("weight") + 1, max_iter)
    return best.select(F.col("id").alias("member_id"), "distance", "hops", "origin")


def member_longest_hop_paths_job(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Longest chain by steps ending at each member; ties to the smaller origin."""
    g = member_graph(spark, tables_dir)
    ids = g.vertices.select(F.col("member_id").alias("id"))
    best = longest_paths(ids, g.edges, F.lit(1), max_iter)
    return best.select(F.col("id").alias("member_id"), F.col("hops").alias("distance"), "origin")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEMBER_GRAPH_BUILD_SQL = r"""
WITH ids AS (
  SELECT member_id AS id FROM member_nodes UNION SELECT src FROM referral_edges UNION SELECT dst FROM referral_edges
), ranked AS (
  SELECT member_id, name, age, joined_at, city_code,
         row_number() OVER (PARTITION BY member_id ORDER BY name NULLS FIRST, age NULLS FIRST,
                            joined_at NULLS FIRST, city_code NULLS FIRST) AS rn
  FROM member_nodes
)
SELECT ids.id AS member_id, r.name, r.age, r.joined_at, r.city_code, r.member_id IS NOT NULL AS listed
FROM ids LEFT JOIN ranked r ON r.member_id = ids.id AND r.rn = 1
"""

_V = "WITH v AS (" + MEMBER_GRAPH_BUILD_SQL + ")"

MEMBER_CANONICAL_EDGES_SQL = (
    "SELECT least(src, dst) AS src, greatest(src, dst) AS dst, weight, created_at FROM referral_edges"
)

MEMBER_TRIPLETS_SQL = (
    _V
    + " SELECT e.src, e.dst, e.weight, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age "
    "FROM referral_edges e LEFT JOIN v s ON s.member_id = e.src LEFT JOIN v d ON d.member_id = e.dst WHERE e.weight > 5"
)

_DEG = (
    ", deg AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree FROM ("
    "SELECT dst AS id, 1 AS i, 0 AS o FROM referral_edges UNION ALL SELECT src, 0, 1 FROM referral_edges) GROUP BY id), "
    "vd AS (SELECT v.*, CAST(coalesce(in_degree, 0) AS BIGINT) AS in_degree, CAST(coalesce(out_degree, 0) AS BIGINT) AS out_degree "
    "FROM v LEFT JOIN deg ON deg.id = v.member_id)"
)

MEMBER_DEGREES_SQL = _V + _DEG + " SELECT member_id, name, in_degree, out_degree FROM vd"

MEMBER_OLDEST_REFERRER_SQL = (
    _V
    + ", c AS (SELECT e.dst, s.member_id AS rid, s.name AS rname, s.age AS rage, "
    "row_number() OVER (PARTITION BY e.dst ORDER BY s.age DESC, s.member_id) AS rn "
    "FROM referral_edges e JOIN v s ON s.member_id = e.src WHERE s.age IS NOT NULL) "
    "SELECT v.member_id, c.rid AS referrer_id, c.rname AS referrer_name, c.rage AS referrer_age "
    "FROM v LEFT JOIN c ON c.dst = v.member_id AND c.rn = 1"
)

MEMBERS_OVER_30_SQL = _V + " SELECT member_id, name, age FROM v WHERE age > 30"

HEAVY_REFERRALS_SQL = "SELECT src, dst, weight, created_at FROM referral_edges WHERE weight > 5"

MEMBER_INDUCED_SUBGRAPH_SQL = (
    _V
    + ", p AS (SELECT member_id FROM v WHERE age >= 30) "
    "SELECT src, dst, weight, created_at FROM referral_edges "
    "WHERE src IN (SELECT member_id FROM p) AND dst IN (SELECT member_id FROM p)"
)

MEMBER_VERTICES_MAPPED_SQL = (
    _V + _DEG + " SELECT member_id, name, age + 10 AS age_plus_10, in_degree, out_degree FROM vd"
)

REFERRAL_EDGES_MAPPED_SQL = "SELECT src, dst, weight * 2 AS weight2, created_at FROM referral_edges"

MEMBER_MAX_DEGREE_SQL = (
    _V
    + _DEG
    + " SELECT * FROM ("
    "(SELECT 'in' AS direction, member_id, in_degree AS degree FROM vd ORDER BY in_degree DESC, member_id LIMIT 1) UNION ALL "
    "(SELECT 'out', member_id, out_degree FROM vd ORDER BY out_degree DESC, member_id LIMIT 1) UNION ALL "
    "(SELECT 'total', member_id, in_degree + out_degree FROM vd ORDER BY in_degree + out_degree DESC, member_id LIMIT 1))"
)

MEMBER_BALANCED_SQL = _V + _DEG + " SELECT member_id, in_degree AS degree FROM vd WHERE in_degree = out_degree"
