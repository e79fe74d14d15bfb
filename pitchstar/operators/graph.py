"""Connected components of the who-played-whom graph.

Min-label propagation with pointer jumping, written as DataFrame joins and
grouped minimums. Each round every node takes the smallest label among
itself and its neighbours, then jumps to its label's label. Labels only
decrease and never leave a component, and the jump halves the remaining
distance to the component's smallest id, so long chains finish in a number
of rounds close to the logarithm of their length instead of their length.

Each round's labels are checkpointed to the session's checkpoint folder,
which cuts the lineage (a lost executor recomputes one round, not all) and
keeps the plan from growing with the number of rounds. The only value the
driver sees per round is the count of labels that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.session import checkpoint_root


def team_edges(events: DataFrame) -> DataFrame:
    """Distinct undirected team pairs of the facts, in both directions; self-pairs dropped."""
    pairs = (
        events.select(F.least("home_id", "away_id").alias("a"), F.greatest("home_id", "away_id").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def team_nodes(events: DataFrame) -> DataFrame:
    """Every id that occurs as home or away id."""
    return events.select(F.explode(F.array("home_id", "away_id")).alias("node")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``edges`` must hold both directions of every undirected edge.
    """
    checkpoint_root(nodes.sparkSession)
    edges = edges.checkpoint(eager=True)
    neighbour_min = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    labels = (
        nodes.join(neighbour_min, nodes["node"] == neighbour_min["src"], "left")
        .select("node", F.least("node", F.coalesce("_m", "node")).alias("label"))
        .checkpoint(eager=True)
    )
    while True:  # labels only fall, so this ends
        # Propagate: smallest label among the node and its neighbours.
        via = (
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy("src")
            .agg(F.min("label").alias("_via"))
        )
        spread = labels.join(via, labels["node"] == via["src"], "left").select(
            "node", F.least("label", F.coalesce("_via", "label")).alias("label")
        )
        # Jump: a node takes its label's label.
        # Only labels in use are looked up. Joined by their complements, they are shuffled once
        # more: Spark can then broadcast them if they turn out few, or split a label that many
        # nodes have, so the nodes of one large component stay spread out.
        used = spread.select(F.col("label").alias("_p")).distinct()
        parent = used.join(spread.select(F.col("node").alias("_p"), F.col("label").alias("_pl")), "_p")
        jumped = (
            spread.join(parent, F.bitwise_not(spread["label"]) == F.bitwise_not(parent["_p"]), "left")
            .select("node", F.least("label", F.coalesce("_pl", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def team_components(events: DataFrame) -> DataFrame:
    """Component of every team id of the facts: the smallest id connected to it by matches."""
    out = connected_components(team_nodes(events), team_edges(events))
    return out.select(F.col("node").alias("team_id"), F.col("component"))
