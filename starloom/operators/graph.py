"""Connected components of a bipartite membership graph, by min-label propagation.

Nodes (e.g. products) are linked when they share a group (e.g. an order).
Instead of forming every pair within a group, each membership row is an
edge node--group, so the edge count equals the number of memberships.  Each
round, a group takes the smallest label among its nodes and a node the
smallest label among its groups, then the label of its label (pointer
jumping, which shortens label chains geometrically); when no label changes,
every node carries the smallest node id of its component.  A round is two aggregations by key,
and the label table is checkpointed each round so lineage stays short and a
lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("starloom")


def components(memberships: DataFrame, node: str, group: str, max_rounds: int = 100) -> DataFrame:
    """``node, component, component_size``: the component's smallest node id and its node count."""
    edges = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(
        F.col("n").isNotNull() & F.col("g").isNotNull()
    ).distinct().checkpoint()
    nodes = memberships.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
    labels = nodes.select("n", F.col("n").alias("label")).checkpoint()
    for rounds in range(1, max_rounds + 1):
        group_label = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        node_label = edges.join(group_label, "g").groupBy("n").agg(F.min("gl").alias("nl"))
        step = labels.join(node_label, "n", "left").select(
            "n",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("mid"),
        )
        # Pointer jumping: a node's label is a node of the same component, so
        # taking the label of its label stays inside the component and halves
        # the length of label chains each round.
        hop = step.select(F.col("n").alias("h"), F.col("mid").alias("hl"))
        new = step.join(hop, step["mid"] == hop["h"], "left").select(
            "n",
            F.least(F.col("mid"), F.coalesce(F.col("hl"), F.col("mid"))).alias("label"),
            (F.least(F.col("mid"), F.coalesce(F.col("hl"), F.col("mid"))) < F.col("old")).alias("changed"),
        ).checkpoint()
        labels = new.select("n", "label")
        if new.where(F.col("changed")).limit(1).count() == 0:
            log.info("components converged after %d rounds", rounds)
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("n").alias(node), F.col("label").alias("component"), "component_size")
