"""The skill co-occurrence graph.

Vertices are distinct skill names with a name-derived 64-bit id
(:func:`jobpulse.functions.hashing.name_id`). An undirected edge joins two
skills listed on the same posting line; its weight is the number of lines
listing both, and it is stored once with ``src < dst`` by signed id.

Pairs are generated inside each row: the line's ids are sorted once, then
exploded in two steps (each id with the ids after it), so no self-join and no
cross join is ever planned. ``groupBy(src, dst).count()`` aggregates partially
in every task, which absorbs pairs of the hot skill before the shuffle.

Subgraph operators return *described* edges: both names, the weight and each
endpoint's degree counted within the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.hashing import name_id

DESCRIBED_COLUMNS = ["src", "dst", "src_name", "dst_name", "weight", "src_degree", "dst_degree"]


def skill_vertices(skill_sets: DataFrame) -> DataFrame:
    """One row per distinct skill name: ``id, name``."""
    names = skill_sets.select(F.explode("skills").alias("name")).distinct()
    return names.select(name_id(F.col("name")).alias("id"), "name")


def skill_occurrences(skill_sets: DataFrame) -> DataFrame:
    """Number of lines listing each skill: ``name, lines``."""
    return skill_sets.select(F.explode("skills").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))


def _sorted_ids(skill_sets: DataFrame) -> DataFrame:
    return skill_sets.select(F.sort_array(F.transform("skills", lambda s: name_id(s))).alias("ids"))


def skill_pairs(skill_sets: DataFrame) -> DataFrame:
    """Every unordered pair of distinct skills on a line: ``src, dst`` with src < dst.

    A line with fewer than two skills yields no pair (its slices are empty), so
    no size filter is needed; such a filter would be pushed below the hashing
    projection and hash every line twice.
    """
    ids = _sorted_ids(skill_sets)
    first = ids.select(F.posexplode("ids").alias("i", "src"), "ids")
    return first.select("src", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("dst"))


def pair_total(skill_sets: DataFrame) -> DataFrame:
    """Size check before aggregation: pairs generated, lines with a pair, largest set."""
    n = F.size("skills").cast("bigint")
    return skill_sets.agg(
        F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0)).cast("bigint").alias("pairs"),
        F.count_if(n >= 2).alias("lines_with_pairs"),
        F.coalesce(F.max(n), F.lit(0)).cast("int").alias("max_set"),
    )


def cooccurrence_edges(skill_sets: DataFrame) -> DataFrame:
    """Weighted undirected edges ``src, dst, weight``."""
    return skill_pairs(skill_sets).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def degrees(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unweighted degree of every vertex on at least one edge: ``[by..], id, degree``."""
    by = by or []
    ends = edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy(*by, "id").agg(F.count(F.lit(1)).alias("degree"))


def name_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach ``src_name`` and ``dst_name`` from the vertex table."""
    src_names = vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst_names = vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return edges.join(src_names, "src", "left").join(dst_names, "dst", "left")


def describe_edges(edges: DataFrame, vertices: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Named edges with each endpoint's degree counted within ``edges``.

    ``by`` lists columns that split the edges into separate graphs (for example
    a threshold); degrees are counted per graph.
    """
    by = by or []
    deg = degrees(edges, by)
    src_deg = deg.select(*by, F.col("id").alias("src"), F.col("degree").alias("src_degree"))
    dst_deg = deg.select(*by, F.col("id").alias("dst"), F.col("degree").alias("dst_degree"))
    out = name_edges(edges, vertices).join(src_deg, [*by, "src"]).join(dst_deg, [*by, "dst"])
    return out.select(*by, *DESCRIBED_COLUMNS)


def _touching(edges: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Edges with at least one endpoint among ``seed_ids`` (a bounded set, broadcast)."""
    seeds = F.broadcast(seed_ids.select(F.col("id").alias("_seed")).distinct())
    flagged = (
        edges.join(seeds.withColumnRenamed("_seed", "_s1"), F.col("src") == F.col("_s1"), "left")
        .join(seeds.withColumnRenamed("_seed", "_s2"), F.col("dst") == F.col("_s2"), "left")
    )
    return flagged.where(F.col("_s1").isNotNull() | F.col("_s2").isNotNull()).drop("_s1", "_s2")


def _within(edges: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Edges with both endpoints among ``seed_ids`` (a bounded set, broadcast)."""
    seeds = F.broadcast(seed_ids.select("id").distinct())
    return edges.join(seeds.withColumnRenamed("id", "src"), "src", "left_semi").join(
        seeds.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def weight_subgraph(edges: DataFrame, vertices: DataFrame, threshold: int) -> DataFrame:
    """Edges heavier than ``threshold`` and the skills they touch (isolated ones drop out)."""
    return describe_edges(edges.where(F.col("weight") > threshold), vertices)


def _edge_order() -> list[Column]:
    return [F.col("weight").desc(), F.col("src").asc(), F.col("dst").asc()]


def top_edges_subgraph(edges: DataFrame, vertices: DataFrame, n: int = 10) -> DataFrame:
    """Endpoints of the n heaviest edges, with every edge among them."""
    top = edges.orderBy(*_edge_order()).limit(n)
    ends = top.select(F.explode(F.array("src", "dst")).alias("id"))
    return describe_edges(_within(edges, ends), vertices)


def hub_subgraph(edges: DataFrame, vertices: DataFrame, n: int = 10, threshold: int = 500) -> DataFrame:
    """Edges heavier than ``threshold`` that touch one of the n highest-degree skills."""
    hubs = degrees(edges).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
    kept = _touching(edges, hubs.select("id")).where(F.col("weight") > threshold)
    return describe_edges(kept, vertices)


def ids_of_names(vertices: DataFrame, names: DataFrame) -> DataFrame:
    """Vertex ids of the given names (exact match); ``names`` has a ``name`` column."""
    return vertices.join(F.broadcast(names.select("name").distinct()), "name", "left_semi").select("id")


def most_listed_skill(skill_sets: DataFrame) -> DataFrame:
    """The skill on most lines, ties to the smaller name: one row ``name``."""
    occ = skill_occurrences(skill_sets)
    return occ.orderBy(F.col("lines").desc(), F.col("name").asc()).limit(1).select("name")


def ego_subgraph(edges: DataFrame, vertices: DataFrame, names: DataFrame, threshold: int = 500) -> DataFrame:
    """Star of edges heavier than ``threshold`` around the named skill."""
    kept = _touching(edges, ids_of_names(vertices, names)).where(F.col("weight") > threshold)
    return describe_edges(kept, vertices)


def ego_top_neighbors(edges: DataFrame, vertices: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """The n heaviest edges of the named skill, ties to the smaller other endpoint."""
    ego = ids_of_names(vertices, names)
    touching = _touching(edges, ego)
    ego_ids = F.broadcast(ego.select(F.col("id").alias("_ego")).distinct())
    other = touching.join(ego_ids, F.col("src") == F.col("_ego"), "left").withColumn(
        "_other", F.when(F.col("_ego").isNotNull(), F.col("dst")).otherwise(F.col("src"))
    )
    top = other.orderBy(F.col("weight").desc(), F.col("_other").asc()).limit(n).drop("_ego", "_other")
    return describe_edges(top, vertices)


def incident_subgraph(edges: DataFrame, vertices: DataFrame, names: DataFrame) -> DataFrame:
    """Every edge with at least one endpoint named in ``names``: ``src, dst, names, weight``."""
    kept = _touching(edges, ids_of_names(vertices, names))
    return name_edges(kept, vertices).select("src", "dst", "src_name", "dst_name", "weight")


def vertices_with_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with its degree in ``edges`` (0 when it has none): ``id, label, name, degree``."""
    deg = degrees(edges)
    out = vertices.join(deg, "id", "left").withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("bigint"))
    return out.select("id", F.col("name").alias("label"), "name", "degree")


def threshold_cuts(edges: DataFrame, thresholds: list[int]) -> DataFrame:
    """Each edge once per threshold it exceeds: ``threshold, src, dst, weight``."""
    ts = F.array(*[F.lit(int(t)).cast("bigint") for t in thresholds])
    return edges.select(F.explode(F.filter(ts, lambda t: F.col("weight") > t)).alias("threshold"), "src", "dst", "weight")


def threshold_sizes(edges: DataFrame, thresholds: list[int]) -> DataFrame:
    """Vertices, edges and weight sum of the cut at every threshold (zeros when empty)."""
    cuts = threshold_cuts(edges, thresholds)
    e = cuts.groupBy("threshold").agg(F.count(F.lit(1)).alias("edges"), F.sum("weight").cast("bigint").alias("weight_sum"))
    v = (
        cuts.select("threshold", F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .groupBy("threshold")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
    spark = edges.sparkSession
    all_t = spark.createDataFrame([(int(t),) for t in thresholds], "threshold bigint")
    out = F.broadcast(all_t).join(e, "threshold", "left").join(v, "threshold", "left")
    return out.select(
        "threshold",
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("weight_sum", F.lit(0)).cast("bigint").alias("weight_sum"),
    )


def weight_sweep(edges: DataFrame, vertices: DataFrame, thresholds: list[int]) -> DataFrame:
    """Described edges of every threshold cut, degrees counted per cut."""
    return describe_edges(threshold_cuts(edges, thresholds), vertices, by=["threshold"])
