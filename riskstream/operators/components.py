"""Connected components of a bipartite graph, by min-label propagation with pointer
jumping.

Nodes (e-mails) are linked through shared values (phone numbers). Each round gives
every shared value the smallest label among its nodes, then every node the smallest
label among its values, then every node its label's own label (labels are nodes of
the same component). Labels only decrease; pointer jumping lets a label cross a long
chain in logarithmically many rounds instead of one hop per round. Each round is two
grouped minimums (partial aggregations) and three joins. The labels are
checkpointed each round to the shared checkpoint folder, so lineage stays short and
a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, via: str) -> DataFrame:
    """Return (node, component, component_size): component is the smallest node (in
    code-point order) of the node's component; isolated nodes are their own component.

    ``nodes`` has column ``node``; ``edges`` has (node, via) pairs.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = nodes.select(node).where(F.col(node).isNotNull()).distinct().withColumn("label", F.col(node))
    labels = labels.checkpoint()
    moved = 1
    while moved:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("via_label"))
        node_label = edges.join(via_label, via).groupBy(node).agg(F.min("via_label").alias("new_label"))
        updated = (labels.join(node_label, node, "left")
                   .select(node, F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label")))
                           .alias("label"), (F.col("new_label") < F.col("label")).alias("_moved")))
        # Pointer jumping: a node also takes its label's own label, which is in the same
        # component and no larger, so labels travel far along long chains each round.
        hop = updated.select(F.col(node).alias("_via_node"), F.col("label").alias("_hop_label"))
        updated = (updated.join(hop, updated["label"] == hop["_via_node"], "left")
                   .select(node, F.least(F.col("label"), F.coalesce(F.col("_hop_label"), F.col("label")))
                           .alias("label"), "_moved"))
        updated = updated.checkpoint()
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "component_size")
