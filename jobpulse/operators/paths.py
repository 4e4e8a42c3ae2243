"""Longest paths ending at every vertex of a directed acyclic graph.

Each vertex keeps its best path so far as ``(distance, hops, origin)``, ordered
by distance descending, then hops descending, then origin ascending. Adding an
edge adds a constant to distance and hops, which preserves that order, so the
best path to a vertex extends the best path to one of its predecessors and a
frontier relaxation is exact:

1. start with every vertex at ``(0, 0, itself)``, all marked changed;
2. each round, join the changed vertices to their out-edges, keep the best
   candidate per target, and merge it into the state with a left join on the
   vertex id; a vertex is marked changed when its candidate beats its path;
3. stop when no vertex changed.

Parallel edges are reduced to the heaviest one per pair first. Edges are
hash-partitioned on ``src`` and the state on ``id`` with the same partition
count, so the frontier join and the merge need no exchange: one shuffle per
round (the best candidate per target). The changed count is observed while
the round is written, so a round is one job. Every round's state is checkpointed to
the shared checkpoint folder (a checkpoint keeps its hash partitioning): the
state is read twice per round, so without the cut the plan would double each
round, and a lost executor recomputes one round at most. A round count above
``max_iter`` (a path that long, or a cycle) raises.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from jobpulse.session import cut_lineage


# State rows per partition: the state and edge tables are sized from the
# vertex count, so every round's tasks stay a few megabytes each.
VERTICES_PER_PARTITION = 1_000_000


class PathsDidNotConverge(RuntimeError):
    """Raised when paths still improve after ``max_iter`` rounds (or the graph has a cycle)."""


def _better(d: Column, h: Column, o: Column, cd: Column, ch: Column, co: Column) -> Column:
    return (d > cd) | ((d == cd) & (h > ch)) | ((d == cd) & (h == ch) & (o < co))


def longest_paths(
    vertex_ids: DataFrame,
    edges: DataFrame,
    cost: Column,
    max_iter: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """``id, distance, hops, origin`` of the costliest path ending at each vertex.

    ``vertex_ids`` has one column ``id``; ``edges`` has ``src, dst`` and the
    columns ``cost`` reads. Costs must be non-negative for the order to be a
    longest-path order on an acyclic graph. ``partitions`` defaults to one per
    ``VERTICES_PER_PARTITION`` vertices.
    """
    n = partitions or max(1, math.ceil(vertex_ids.count() / VERTICES_PER_PARTITION))
    step = cut_lineage(
        edges.select("src", "dst", cost.cast("bigint").alias("cost"))
        .groupBy("src", "dst")
        .agg(F.max("cost").alias("cost"))
        .repartition(n, "src")
    )
    state = cut_lineage(
        vertex_ids.select(
            F.col("id"),
            F.lit(0).cast("bigint").alias("distance"),
            F.lit(0).alias("hops"),
            F.col("id").alias("origin"),
            F.lit(True).alias("changed"),
        ).repartition(n, "id")
    )
    rounds = 0
    while True:
        frontier = state.where("changed")
        cand = frontier.join(step, frontier["id"] == step["src"]).select(
            F.col("dst").alias("id"),
            (F.col("distance") + F.col("cost")).alias("distance"),
            (F.col("hops") + 1).alias("hops"),
            "origin",
        )
        best = cand.groupBy("id").agg(
            F.min(F.struct((-F.col("distance")).alias("nd"), (-F.col("hops")).alias("nh"), F.col("origin").alias("o"))).alias("b")
        ).select("id", (-F.col("b.nd")).alias("bd"), (-F.col("b.nh")).alias("bh"), F.col("b.o").alias("bo"))
        merged = state.join(best, "id", "left")
        wins = F.col("bd").isNotNull() & _better(
            F.col("bd"), F.col("bh"), F.col("bo"), F.col("distance"), F.col("hops"), F.col("origin")
        )
        nxt = merged.select(
            "id",
            F.when(wins, F.col("bd")).otherwise(F.col("distance")).alias("distance"),
            F.when(wins, F.col("bh")).otherwise(F.col("hops")).alias("hops"),
            F.when(wins, F.col("bo")).otherwise(F.col("origin")).alias("origin"),
            wins.alias("changed"),
        )
        rounds += 1
        observed = Observation(f"round-{rounds}")
        state = cut_lineage(nxt.observe(observed, F.count_if("changed").alias("changed")))
        changed = observed.get["changed"]
        if changed == 0:
            return state.drop("changed")
        if rounds > max_iter:
            raise PathsDidNotConverge(f"paths still improve after {max_iter} rounds; the graph may have a cycle")
