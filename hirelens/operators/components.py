"""Connected components of a bipartite node-group graph, by label propagation.

Nodes are linked when they share a group (for example the same job id).  Each
round every group takes the smallest label of its nodes and every node the
smallest label of its groups; then every node jumps to its label's label
(pointer jumping), which is in the same component, so along a chain the
distance a label has travelled about doubles per round and the rounds grow
with the logarithm of the chain length, not the length.  After no label
changes, each node's label is the smallest node of its component.  The graph is never expanded into node pairs:
a group with a million members costs one aggregate and one join per round,
not a million squared links.  Rounds are cut from their lineage with reliable
checkpoints, and the loop runs until nothing changes (no round cap), so the
result is exact for any component diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) for every node of ``edges``; component = smallest node id."""
    e = edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    labels = e.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        group_min = e.join(labels, "n").groupBy("g").agg(F.min("label").alias("glabel"))
        spread = e.join(group_min, "g").groupBy("n").agg(F.min("glabel").alias("label"))
        parents = spread.select(F.col("n").alias("label"), F.col("label").alias("_up"))
        new = (spread.join(parents, "label", "left")
               .select("n", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "n")
                   .filter(F.col("label") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
