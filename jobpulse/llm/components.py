"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.session import cut_lineage


def _only_stars(links: DataFrame) -> bool:
    """Whether each larger end ``a`` has one edge and is nobody's smaller end ``b``."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("vertex"), F.lit(1).alias("up")), F.struct(F.col("b").alias("vertex"), F.lit(0).alias("up")))))
    counts = ends.groupBy("vertex").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return counts.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for each vertex of the edges ``a, b``; a component is named by its smallest vertex.

    Alternates two steps until each component is a star around that vertex: larger neighbours are hung on a
    vertex's smallest neighbour, then the vertex itself and its smaller ones
    are. Each step aggregates minima and writes its edges; the number
    of rounds grows with the logarithm of a component's size. Null ends and
    loops are left out.
    """
    links = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        closer = hung.join(least, "a")
        small = closer.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        links = cut_lineage(small.where("a != b").distinct())
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
