"""The club graph: clubs linked by the players they share.

Both algorithms iterate DataFrame joins and aggregations until a fixed point.
Each iteration's result is materialised through ``materialize`` (a reliable
checkpoint or a table written to shared storage), so lineage stays short and
a lost executor recomputes at most one iteration. Only convergence scalars
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Materialize = Callable[[DataFrame, str], DataFrame]


def connected_components(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Every node takes the smallest label among its neighbours and then the
    label of that label, so the distance a label has travelled doubles each
    time. Stops only when nothing changes. A node with very many neighbours is
    one partial ``min`` per task.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a is not null and b is not null").distinct(), "component_edges")
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "component_labels")
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        of_label = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        new = materialize(
            lower.join(of_label, "label", "left").select("a", F.least("label", "next").alias("label"), "old"),
            "component_labels",
        )
        if new.where("label < old").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels = new.drop("old")


def club_network_components(roster: DataFrame, materialize: Materialize) -> DataFrame:
    """Connected groups of clubs that shared players, labelled by their smallest slug.

    Every player links each of their clubs to the first one by name, which
    connects the same clubs as all pairs would.
    """
    played = roster.select("player_transfermarkt_id", "team").distinct()
    first = played.groupBy("player_transfermarkt_id").agg(F.min("team").alias("b"))
    edges = played.join(first, "player_transfermarkt_id").select(F.col("team").alias("a"), "b")
    labels = connected_components(edges, materialize)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("team"), "component", "size")


def club_transfer_pagerank(
    moves: DataFrame,
    teams: DataFrame,
    materialize: Materialize,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """PageRank of clubs over player moves, weighted by move counts.

    Rank mass of clubs with no outgoing move is spread evenly over all clubs.
    Iterates until the L1 change of the rank vector is below ``tolerance``.
    """
    nodes = materialize(teams.select("team").distinct(), "pr_nodes")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    weights = moves.groupBy(F.col("from_team").alias("src"), F.col("to_team").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = materialize(
        weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "pr_transitions"
    )
    has_out = out.select(F.col("src").alias("team"), F.lit(True).alias("has_out"))
    flagged = materialize(
        nodes.join(has_out, "team", "left").select("team", F.coalesce("has_out", F.lit(False)).alias("has_out")),
        "pr_flags",
    )
    rank = materialize(flagged.withColumn("rank", F.lit(1.0 / n)), "pr_rank_0")
    dangling = rank.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    delta, i = float("inf"), 0
    while delta >= tolerance:
        i += 1
        contrib = (
            transitions.join(rank.select(F.col("team").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("team"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = flagged.join(contrib, "team", "left").select(
            "team", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        new = materialize(new, f"pr_rank_{i}")
        stats = (
            new.join(rank.select("team", F.col("rank").alias("old")), "team")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
            )
            .first()
        )
        rank, dangling, delta = new, stats["dangling"] or 0.0, stats["delta"]
    return rank.select("team", "rank")
