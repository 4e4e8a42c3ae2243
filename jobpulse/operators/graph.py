"""Property-graph operators over a pair of DataFrames.

A graph is a vertex table (one row per id, any attribute columns) and an edge
table (``src, dst`` plus attributes). Parallel edges and exact copies are kept:
every edge row is an edge. Operators are plain joins and aggregations, so the
planner chooses broadcast or shuffle per join, and AQE splits the partitions of
a hot vertex (a recruiter holding a tenth of all edges) in skewed joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    id_col: str = "id"


def build_graph(vertex_rows: DataFrame, edges: DataFrame, id_col: str, attributes: list[str]) -> Graph:
    """One vertex per id seen in ``vertex_rows`` or as an edge endpoint.

    Attributes come from the id's smallest row ordered by ``attributes`` (nulls
    first); ids seen only in edges get null attributes and ``listed`` false.
    All three id sources meet in one aggregation, so the vertex table costs a
    single shuffle; ``min`` ignores the null structs of edge endpoints.
    """
    attr_type = vertex_rows.select(F.struct(*attributes).alias("a")).schema["a"].dataType
    null_attrs = F.lit(None).cast(attr_type)
    ids = (
        vertex_rows.select(F.col(id_col).alias("_id"), F.struct(*attributes).alias("a"))
        .unionByName(edges.select(F.col("src").alias("_id"), null_attrs.alias("a")))
        .unionByName(edges.select(F.col("dst").alias("_id"), null_attrs.alias("a")))
    )
    agg = ids.groupBy("_id").agg(F.min("a").alias("a"))
    vertices = agg.select(
        F.col("_id").alias(id_col), *[F.col("a")[c].alias(c) for c in attributes], F.col("a").isNotNull().alias("listed")
    )
    return Graph(vertices, edges, id_col)


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Undirected view: ``src`` becomes the smaller endpoint. Duplicates are kept."""
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(lo.alias("src"), hi.alias("dst"), *rest)


def filter_vertices(g: Graph, predicate: Column) -> DataFrame:
    return g.vertices.where(predicate)


def filter_edges(g: Graph, predicate: Column) -> DataFrame:
    return g.edges.where(predicate)


def triplets(g: Graph, attributes: list[str], predicate: Column | None = None) -> DataFrame:
    """Each edge (optionally filtered) with ``src_*`` and ``dst_*`` vertex attributes."""
    edges = g.edges if predicate is None else g.edges.where(predicate)
    src = g.vertices.select(F.col(g.id_col).alias("src"), *[F.col(a).alias(f"src_{a}") for a in attributes])
    dst = g.vertices.select(F.col(g.id_col).alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attributes])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def edge_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` for every endpoint, one aggregation."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))


def attach_degrees(g: Graph) -> DataFrame:
    """Every vertex with ``in_degree`` and ``out_degree`` (0 when none)."""
    deg = edge_degrees(g.edges).withColumnRenamed("id", g.id_col)
    out = g.vertices.join(deg, g.id_col, "left")
    return out.withColumn("in_degree", F.coalesce("in_degree", F.lit(0)).cast("bigint")).withColumn(
        "out_degree", F.coalesce("out_degree", F.lit(0)).cast("bigint")
    )


def max_degree_vertices(g: Graph) -> DataFrame:
    """The vertex with the largest in, out and total degree, ties to the smaller id.

    One global aggregation of ``min(struct(-degree, id))`` per direction, which
    combines partially in every task.
    """
    deg = attach_degrees(g).withColumn("total", F.col("in_degree") + F.col("out_degree"))
    idc = F.col(g.id_col)
    best = deg.agg(
        *[F.min(F.struct((-F.col(c)).alias("neg"), idc.alias("id"))).alias(d) for d, c in (("in", "in_degree"), ("out", "out_degree"), ("total", "total"))]
    )
    rows = best.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("direction"), F.col(d)["id"].alias(g.id_col), (-F.col(d)["neg"]).alias("degree"))
                    for d in ("in", "out", "total")
                ]
            )
        ).alias("r")
    )
    return rows.select("r.*").where(F.col(g.id_col).isNotNull())


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (0 = 0 included)."""
    deg = attach_degrees(g)
    return deg.where(F.col("in_degree") == F.col("out_degree")).select(g.id_col, F.col("in_degree").alias("degree"))


def aggregate_neighbors_max(g: Graph, by: str, attributes: list[str]) -> DataFrame:
    """For every vertex, the in-neighbour with the greatest ``by`` (ties to smaller id).

    Sources with a null ``by`` are skipped; vertices with no candidate keep a
    row of nulls. Columns: id, ``referrer_id``, ``referrer_<attr>``...
    """
    src = g.vertices.select(F.col(g.id_col).alias("src"), F.col(by).alias("_by"), *[F.col(a).alias(f"_a_{a}") for a in attributes])
    cand = g.edges.select("src", "dst").join(src, "src").where(F.col("_by").isNotNull())
    best = cand.groupBy("dst").agg(
        F.min(F.struct((-F.col("_by")).alias("k"), F.col("src").alias("id"), *[F.col(f"_a_{a}").alias(a) for a in attributes])).alias("b")
    )
    out = g.vertices.select(g.id_col).join(best.withColumnRenamed("dst", g.id_col), g.id_col, "left")
    return out.select(
        g.id_col, F.col("b")["id"].alias("referrer_id"), *[F.col("b")[a].alias(f"referrer_{a}") for a in attributes]
    )


def induced_edges(g: Graph, vertex_predicate: Column) -> DataFrame:
    """Edge rows whose endpoints both pass ``vertex_predicate``."""
    passing = g.vertices.where(vertex_predicate).select(F.col(g.id_col).alias("_id"))
    return g.edges.join(passing.withColumnRenamed("_id", "src"), "src", "left_semi").join(
        passing.withColumnRenamed("_id", "dst"), "dst", "left_semi"
    ).select(*g.edges.columns)
