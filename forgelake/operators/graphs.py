"""Iterative graph algorithms using joins and aggregations. Each pass writes to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.operators.joins import Salting, fits_broadcast, lookup
from forgelake.scratch import materialize

# Number of PageRank iterations between lineage truncations.
_ITERATIONS_PER_PASS = 5

# Broadcasts accumulate across passes, so each label mapping row counts as this many narrow rows.
_RELABEL_ROW_WEIGHT = 4


def _symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct `(node, neighbour)` edges in both directions, excluding self-loops."""
    directions = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    )
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.inline(F.array(*directions)))
        .distinct()
    )


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node sort key. The first pass prefers the smallest node (the star's hub); later passes use a hash."""
    priority = F.xxhash64(F.lit(iteration), node_col) if iteration else F.lit(0)
    return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Relabel both endpoints and drop self-loops. Broadcast `label_map` if it fits; otherwise salt high-degree nodes."""
    neighbour_map = label_map.toDF("neighbour", "other")
    if fits_broadcast(label_map, F.lit(_RELABEL_ROW_WEIGHT)):
        src_relabelled = edges.join(F.broadcast(label_map), "node")
        relabelled = src_relabelled.join(
            F.broadcast(neighbour_map), "neighbour"
        ).select("renamed", "other")
    else:
        salting = Salting(edges.groupBy("node").count())
        src_relabelled = salting.lookup(edges, label_map, "node", F.col("neighbour"))
        relabelled = (
            salting.lookup(src_relabelled, neighbour_map, "neighbour", F.col("node"))
            .select("renamed", "other")
            .distinct()
        )
    return relabelled.filter(F.col("renamed") != F.col("other")).toDF(
        "node", "neighbour"
    )


def connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Return `(node, component)` labels for nodes connected through shared values of `link_col`.

    The label is one of the component's nodes. Isolated nodes are omitted. `memberships` is read twice.
    Each link value becomes a star around its smallest node rather than a clique. The graph then undergoes
    randomized contraction (Bögeholz et al., 2020): every node takes the label of the first-ranked node among
    itself and its neighbours, which shrinks the graph by a constant factor per pass regardless of its diameter.
    """
    hubs = memberships.groupBy(link_col).agg(F.min(node_col).alias("_hub"))
    edges = materialize(
        _symmetrize_edges(
            lookup(memberships, hubs, link_col, how="inner"), node_col, "_hub"
        )
    )
    labels = edges.toDF("node", "component").limit(0)

    label_maps = []
    while not edges.isEmpty():
        min_priority = F.least(
            _node_priority("node", len(label_maps)),
            _node_priority("neighbour", len(label_maps)),
        )
        label_map = materialize(
            edges.groupBy("node").agg(F.min(min_priority)["node"].alias("renamed"))
        )
        label_maps.append(label_map)
        edges = materialize(_relabel_edges(edges, label_map))

    for label_map in reversed(label_maps):
        joined = lookup(label_map, labels.toDF("renamed", "component"), "renamed")
        labels = joined.select(
            "node", F.coalesce("component", "renamed").alias("component")
        )
    return labels.toDF(node_col, "component")


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank `(node, score)` for an undirected graph of distinct edges `(a, b, weight)`."""
    directions = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ("ab", "ba")
    )
    directed_edges = materialize(edges).select(F.inline(F.array(*directions)), "weight")
    nodes = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    salting = Salting(directed_edges.groupBy("node").count())
    share = (F.col("weight") / F.col("strength")).alias("share")
    transitions = materialize(
        salting.lookup(directed_edges, nodes, "node", F.col("neighbour")).select(
            "node", "neighbour", share
        )
    )

    # Scores stay scaled by the node count, so the count is only needed for the final normalization.
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = salting.lookup(
            transitions, scores, "node", F.col("neighbour"), "inner"
        )
        new_score = (1 - damping) + damping * F.sum(F.col("score") * F.col("share"))
        scores = contributions.groupBy("neighbour").agg(new_score).toDF("node", "score")
        if iteration % _ITERATIONS_PER_PASS == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.withColumn("score", F.col("score") / nodes.agg(F.count("*")).scalar())
