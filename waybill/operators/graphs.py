"""Graph algorithms over edge tables with the columns ``source`` and ``target``.

Each iteration ends in a reliable checkpoint, so a lost executor costs one iteration at most.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.numbers import total
from waybill.operators.skew import lookup_join
from waybill.session import cached, materialize, materialize_with_metrics

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, ignoring edge direction.

    Tasks contract bounded chunks of adjacent edges into local components. Nodes shared between
    chunks link these into a much smaller graph, and this repeats until the graph fits in one chunk.
    Range partitioning by edge rather than by node splits high-degree nodes across chunks. Use a
    self-loop to include an isolated node.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    label_schema = f"node {node_type}, piece {node_type}"
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _local_components(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _local_components(pd.concat(chunk))

    levels = []
    current_edges, edge_count = materialize_with_metrics(
        edges.select("source", "target"), F.count("*")
    )
    while edge_count > chunk_size:
        local_labels = materialize(
            current_edges.select(F.inline(both_directions))
            .repartitionByRange("source", "target")
            .sortWithinPartitions("source")
            .mapInPandas(contract_chunks, label_schema)
        )
        levels.append(
            local_labels.groupBy("node").agg(F.min("piece").alias("component"))
        )
        current_edges, edge_count = materialize_with_metrics(
            local_labels.join(levels[-1], "node")
            .where(F.col("piece") != F.col("component"))
            .select(F.col("piece").alias("source"), F.col("component").alias("target"))
            .distinct(),
            F.count("*"),
        )

    last_chunk = current_edges.coalesce(1).mapInPandas(contract_chunks, label_schema)
    labels = materialize(last_chunk.toDF("node", "component"))
    for level in reversed(levels):
        merged = lookup_join(
            level, labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add the component ``size`` to each labelled node."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(labels, sizes, "component").select("node", "component", "size")


def _local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the smallest node it is connected to within this chunk of edges."""
    codes, nodes = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "piece": nodes[root]})


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    Scores sum to 1. A dangling node's score is distributed uniformly across all nodes.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    inflow, node_count = materialize_with_metrics(
        nodes.withColumn("inflow", F.lit(0.0)), F.count("*")
    )
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(outflow, "source").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    with_self_loops = transitions.union(inflow.select("node", "node", F.lit(0.0)))
    transitions, transition_count = materialize_with_metrics(
        with_self_loops, F.count("*")
    )

    def compute_scores(inflow: DataFrame, total_inflow: float) -> DataFrame:
        # Redistribute the rank that was not propagated along an edge uniformly.
        base_score = (1 - damping * total_inflow) / max(node_count, 1)
        return inflow.select(
            "node", (damping * F.col("inflow") + base_score).alias("score")
        )

    total_inflow = 0.0
    # Partition the edges once so that each iteration shuffles only scores.
    by_source = transitions.repartition(transition_count // EDGES_PER_TASK + 1, "node")
    with cached(by_source.sortWithinPartitions("node")) as transitions:
        for _ in range(iterations):
            inflow, total_inflow = materialize_with_metrics(
                transitions.join(compute_scores(inflow, total_inflow), "node")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("inflow")),
                total("inflow"),
            )
    return compute_scores(inflow, total_inflow)


def cheapest_paths(
    edges: DataFrame, sources: DataFrame, get_tile: Callable[[Column], Column]
) -> DataFrame:
    """Return the minimum path ``cost`` to each reachable ``node`` from any node in ``sources``.

    Node IDs must be integers and edge costs positive integers. ``get_tile`` maps a node to a tile
    with a bounded number of edges. One task extends paths up to their tile's boundary, so the
    iteration count depends on the tile crossings along a path, not on its number of edges.
    """
    tiled_edges = materialize(edges.withColumn("tile", get_tile(F.col("source"))))
    costs = sources.select(
        "node", F.lit(0).cast("long").alias("cost"), F.lit(True).alias("is_open")
    )
    costs, open_count = materialize_with_metrics(
        costs.distinct(), F.count_if("is_open")
    )
    while open_count:
        entries = costs.where("is_open").withColumn("tile", get_tile(F.col("node")))
        relaxed = (
            tiled_edges.join(entries.select("tile").distinct(), "tile", "left_semi")
            .groupBy("tile")
            .cogroup(entries.groupBy("tile"))
            .applyInPandas(_relax_tile, "tile long, node long, cost long")
            .select(
                "node",
                "cost",
                (get_tile(F.col("node")) != F.col("tile")).alias("is_open"),
            )
        )
        # False sorts first on ties, so a node is reopened only if its cost decreased.
        costs, open_count = materialize_with_metrics(
            relaxed.union(costs.withColumn("is_open", F.lit(False)))
            .groupBy("node")
            .agg(F.min(F.struct("cost", "is_open")).alias("best"))
            .select("node", "best.*"),
            F.count_if("is_open"),
        )
    return costs.drop("is_open")


def _relax_tile(key: tuple, edges: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """Relax one tile's edges from its entry nodes until the costs converge."""
    codes, nodes = pd.factorize(
        np.concatenate([edges["source"], edges["target"], entries["node"]])
    )
    source, target, entry = np.split(codes, [len(edges), 2 * len(edges)])
    edge_cost = edges["cost"].to_numpy()
    infinity = np.iinfo(np.int64).max
    cost = np.full(len(nodes), infinity)
    cost[entry] = entries["cost"]
    is_improved = cost < infinity
    while is_improved.any():
        active = is_improved[source]
        prev_cost = cost.copy()
        np.minimum.at(cost, target[active], cost[source[active]] + edge_cost[active])
        is_improved = cost < prev_cost
    return pd.DataFrame({"tile": key[0], "node": nodes, "cost": cost})[cost < infinity]
