"""Communities of a weighted undirected graph, by modularity.

A vertex belongs where its edges weigh more than its own and the community's total weight let expect. So a
vertex linked to everything, such as a skill that a third of all postings name, draws no other vertices together.

In each round half of the vertices, dealt anew by a hash, move to the best community
among their neighbours'; ties go to the smaller name. When few still move,
communities become the vertices of a smaller graph, as long as this raises the modularity. The result
depends on the graph alone, not on how it is partitioned.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.session import cut_lineage, drop_scratch, scratch_path, stored

ROUNDS = 8  # of moves between two merges
SETTLED = 0.01  # part of the vertices; when fewer move, communities are merged


def modularity(arcs: DataFrame, members: DataFrame, total: float) -> float:
    """Share of weight within communities, less what chance would put there."""
    placed = arcs.join(members.withColumnRenamed("id", "a"), "a").join(members.select(F.col("id").alias("b"), F.col("community").alias("other")), "b")
    sums = placed.groupBy("community").agg(F.sum(F.when(F.col("community") == F.col("other"), F.col("weight")).otherwise(0)).alias("inner"), F.sum("weight").alias("all"))
    return sums.agg(F.sum(F.col("inner") / total - F.pow(F.col("all") / total, F.lit(2)))).first()[0] or 0.0


def _move(arcs: DataFrame, strength: DataFrame, members: DataFrame, total: float, turn: int) -> DataFrame:
    """``members`` after one round of moves."""
    own = members.join(strength, "id")
    sizes = own.groupBy("community").agg(F.sum("strength").alias("size"))
    here = own.select(F.col("id").alias("a"), F.col("community").alias("home"), "strength")
    links = arcs.where("a != b").join(members.withColumnRenamed("id", "b"), "b").groupBy("a", "community").agg(F.sum("weight").alias("weight"))
    # staying is an option also where no neighbour is in the same community
    options = links.unionByName(members.select(F.col("id").alias("a"), "community", F.lit(0).cast("bigint").alias("weight"))).groupBy("a", "community").agg(F.sum("weight").alias("weight"))
    judged = options.join(here, "a").join(sizes, "community")
    stays = F.col("community") == F.col("home")
    others = F.col("size") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("weight") - F.col("strength") * others / total
    best = judged.groupBy("a").agg(
        F.min(F.struct((-gain).alias("loss"), (~stays).alias("moves"), "community"))["community"].alias("best"), F.first("home").alias("home")
    )
    asked = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0
    new = F.when(asked, F.col("best")).otherwise(F.col("home"))
    return best.select(F.col("a").alias("id"), new.alias("community"), (new != F.col("home")).alias("moved"))


def communities(edges: DataFrame) -> DataFrame:
    """``id, community`` for each vertex of the edges ``src, dst, weight``; a community is named by its smallest vertex.

    Each edge is given once. Weights are whole numbers above 0. A graph without edges gives no rows.
    """
    # each step is a table: a checkpoint would carry the constraints of all steps before it into the next plan
    spark, numbers = edges.sparkSession, count()
    scratch = scratch_path(spark, "communities")
    table = lambda rows: stored(rows, f"{scratch}/{next(numbers)}")
    arcs = table(edges.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b"), "weight"), F.struct(F.col("dst").alias("a"), F.col("src").alias("b"), "weight")))))
    total = float(arcs.agg(F.sum("weight")).first()[0] or 0)
    found = table(arcs.select(F.col("a").alias("id")).distinct().withColumn("community", F.col("id")))
    if not total:
        return cut_lineage(found)
    quality = modularity(arcs, found, total)
    while True:
        strength = table(arcs.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("strength")))
        members = strength.select("id", F.col("id").alias("community"))
        for turn in range(ROUNDS):
            placed = table(_move(arcs, strength, members, total, turn))
            members = placed.drop("moved")
            if placed.agg(F.avg(F.col("moved").cast("int"))).first()[0] < SETTLED:
                break
        new = modularity(arcs, members, total)
        if new <= quality + 1e-9:
            names = found.groupBy("community").agg(F.min("id").alias("name"))
            named = cut_lineage(found.join(names, "community").select("id", F.col("name").alias("community")))
            drop_scratch(spark, scratch)
            return named
        quality = new
        step = members.select(F.col("id").alias("community"), F.col("community").alias("next"))
        found = table(found.join(step, "community").select("id", F.col("next").alias("community")))
        ends = [members.select(F.col("id").alias(end), F.col("community").alias(f"new_{end}")) for end in "ab"]
        arcs = table(arcs.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("new_a").alias("a"), F.col("new_b").alias("b")).agg(F.sum("weight").alias("weight")))
