"""Assign each day's deliveries to the fewest courier rounds that satisfy the time constraints."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import seconds_between
from waybill.operators.graphs import EDGES_PER_TASK, connected_components
from waybill.operators.groups import map_sorted_groups
from waybill.operators.proximity import SearchBounds, proximity_join
from waybill.operators.rows import first_per_key, union_by_name
from waybill.operators.skew import lookup_join
from waybill.session import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

MAX_GAP_S = 1800
TRANSFER_SPEED_MPS = 7
TRANSFER_RANGE = SearchBounds(
    radius_m=MAX_GAP_S * TRANSFER_SPEED_MPS, after_s=MAX_GAP_S
)

_EDGE_COLUMNS = ["source", "target"]


def plan_delivery_rounds(
    routes: DataFrame, max_task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each delivery a round and stop number, minimising the number of ``rounds`` per day.

    Each link between consecutive deliveries saves a round, so the optimal plan is a maximum
    bipartite matching. It is solved per connected component, typically one town on one day.
    Components with up to ``max_task_links`` links are matched in one task, larger ones across tasks.
    """
    deliveries = materialize(
        routes.where(F.col("fixes") >= 2).withColumn(
            "work_date", F.to_date("picked_up_at")
        )
    )
    links = materialize(_find_candidate_links(deliveries))
    components = connected_components(links).toDF("source", "component")
    component_links = materialize(links.join(components, "source"))
    component_sizes = component_links.groupBy("component").count()
    large_components, large_component_count = materialize_with_metrics(
        component_sizes.where(F.col("count") > max_task_links), F.count("*")
    )
    small_component_links = component_links.join(
        F.broadcast(large_components), "component", "left_anti"
    )
    stop_schema = "order_id long, round_id long, stop_no int"
    stops = map_sorted_groups(
        small_component_links,
        ["component"],
        _EDGE_COLUMNS,
        _assign_rounds_in_memory,
        stop_schema,
    )
    if large_component_count:
        large_component_links = component_links.join(
            F.broadcast(large_components), "component", "left_semi"
        ).drop("component")
        matching = _augment_matching(
            large_component_links,
            _match_in_chunks(large_component_links, max_task_links),
        )
        stops = stops.unionByName(_assign_rounds_by_joins(matching))
    assignments = materialize(
        deliveries.join(stops, "order_id", "left").select(
            "order_id",
            "work_date",
            F.coalesce("round_id", "order_id").alias("round_id"),
            F.coalesce("stop_no", F.lit(1)).alias("stop_no"),
        )
    )
    daily_round_counts = assignments.groupBy("work_date").agg(
        F.count_if(F.col("stop_no") == 1).alias("rounds")
    )
    plan = lookup_join(assignments, daily_round_counts, "work_date")
    return plan.select("order_id", "work_date", "rounds", "round_id", "stop_no")


def _find_candidate_links(deliveries: DataFrame) -> DataFrame:
    def select_endpoints(prefix: str, event_time: Column) -> DataFrame:
        position = (F.col(f"{prefix}_{axis}").alias(axis) for axis in ("lat", "lon"))
        return deliveries.select(
            "order_id", "work_date", event_time.alias("event_time"), *position
        )

    ended_at = F.timestamp_seconds(F.unix_seconds("picked_up_at") + F.col("delivery_s"))
    gap_s = seconds_between("probe.event_time", "point.event_time")
    return (
        proximity_join(
            select_endpoints("end", ended_at),
            select_endpoints("start", F.col("picked_up_at")),
            TRANSFER_RANGE,
        )
        .where("probe.work_date = point.work_date")
        .where(F.col("distance_m") <= TRANSFER_SPEED_MPS * gap_s)
        .select(
            F.col("probe.order_id").alias("source"),
            F.col("point.order_id").alias("target"),
        )
    )


def _assign_rounds_in_memory(links: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Compute a maximum matching and trace each delivery back to the start of its round."""
    codes, order_ids = pd.factorize(
        np.concatenate([links["source"], links["target"]]), sort=True
    )
    predecessor = _maximum_matching(*np.split(codes, 2), len(order_ids))
    depth = (predecessor >= 0).astype(np.int32)
    root = np.where(predecessor >= 0, predecessor, np.arange(len(order_ids)))
    while (root[root] != root).any():
        depth, root = depth + depth[root], root[root]
    return pd.DataFrame(
        {"order_id": order_ids, "round_id": order_ids[root], "stop_no": depth + 1}
    )


def _maximum_matching(
    source: np.ndarray, target: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the source matched to each target, or -1 if the target is unmatched.

    Each phase grows disjoint alternating trees from all unmatched sources at once, and augments one
    path in every tree that reaches an unmatched target. When none does, the matching is maximum.
    """
    target_of, source_of = np.full((2, node_count), -1)
    while True:
        is_frontier = target_of < 0
        root = np.arange(node_count)
        parent = np.full(node_count, -1)
        while (is_new := is_frontier[source] & (parent[target] < 0)).any():
            parent[target[is_new]] = source[is_new]
            matched_targets = target[is_new & (source_of[target] >= 0)]
            root[source_of[matched_targets]] = root[parent[matched_targets]]
            is_frontier = (
                np.bincount(source_of[matched_targets], minlength=node_count) > 0
            )
        unmatched_targets = np.flatnonzero((parent >= 0) & (source_of < 0))
        if not len(unmatched_targets):
            return source_of
        path_targets = unmatched_targets[
            np.unique(root[parent[unmatched_targets]], return_index=True)[1]
        ]
        while len(path_targets):
            path_sources = parent[path_targets]
            previous_targets = target_of[path_sources]
            target_of[path_sources], source_of[path_targets] = (
                path_targets,
                path_sources,
            )
            path_targets = previous_targets[previous_targets >= 0]


def _match_in_chunks(links: DataFrame, links_per_chunk: int) -> DataFrame:
    """Build an initial matching from vertex-disjoint chunks of about ``links_per_chunk`` links.

    Links with both endpoints still unmatched are rehashed into new chunks until none remain.
    """

    def match_chunk(chunk: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        codes, order_ids = pd.factorize(
            np.concatenate([chunk["source"], chunk["target"]])
        )
        predecessor = _maximum_matching(*np.split(codes, 2), len(order_ids))
        return pd.DataFrame({"source": order_ids[predecessor], "target": order_ids})[
            predecessor >= 0
        ]

    matchings, link_count = [], links.count()
    while link_count:
        chunk_count, seed = math.ceil(math.sqrt(link_count / links_per_chunk)), F.lit(
            len(matchings)
        )
        source_chunk, target_chunk = (
            F.pmod(F.xxhash64(endpoint, seed), F.lit(chunk_count))
            for endpoint in _EDGE_COLUMNS
        )
        same_chunk_links = links.where(source_chunk == target_chunk).withColumn(
            "chunk", source_chunk
        )
        matching = map_sorted_groups(
            same_chunk_links,
            ["chunk"],
            _EDGE_COLUMNS,
            match_chunk,
            "source long, target long",
        )
        matchings.append(materialize(matching))
        for endpoint in _EDGE_COLUMNS:
            links = links.join(matchings[-1].select(endpoint), endpoint, "left_anti")
        links, link_count = materialize_with_metrics(links, F.count("*"))
    return union_by_name(matchings)


def _augment_matching(links: DataFrame, matching: DataFrame) -> DataFrame:
    """Augment a matching until it is maximum, running the ``_maximum_matching`` phases as joins."""
    sources = materialize_as_parquet(links.select("source").distinct(), "link-sources")
    empty_path = F.array().cast("array<struct<source:long,target:long>>")
    while True:
        unmatched_sources = sources.join(matching, "source", "left_anti")
        frontier = unmatched_sources.withColumns(
            {"root": F.col("source"), "path": empty_path}
        )
        source_by_target = matching.select("target", F.col("source").alias("owner"))
        levels = []
        while not levels or not frontier.isEmpty():
            outgoing_links = links.join(frontier.select("source"), "source")
            # Choosing by hash spreads targets across the trees, so many find an augmenting path.
            reached_targets = outgoing_links.groupBy("target").agg(
                F.min_by("source", F.xxhash64(*_EDGE_COLUMNS)).alias("source")
            )
            if levels:
                reached_targets = reached_targets.join(
                    union_by_name(levels).select("target"), "target", "left_anti"
                )
            level = (
                reached_targets.join(frontier, "source")
                .join(source_by_target, "target", "left")
                .withColumn("path", F.array_append("path", F.struct(*_EDGE_COLUMNS)))
            )
            levels.append(materialize_as_parquet(level, "reached-targets"))
            augmenting_paths = union_by_name(levels).where(F.col("owner").isNull())
            active_paths = levels[-1].join(
                augmenting_paths.select("root"), "root", "left_anti"
            )
            frontier = active_paths.select(
                F.col("owner").alias("source"), "root", "path"
            )
        if augmenting_paths.isEmpty():
            return matching
        new_matches = first_per_key(augmenting_paths, ["root"], ["target"]).select(
            F.inline("path")
        )
        unchanged_matches = matching.join(
            new_matches.select("source"), "source", "left_anti"
        )
        matching = materialize_as_parquet(
            unchanged_matches.unionByName(new_matches).hint("rebalance"), "matching"
        )


def _assign_rounds_by_joins(matching: DataFrame) -> DataFrame:
    """Trace each delivery back to the start of its round by pointer jumping with self-joins."""
    stops = matching.select("target", "source", F.lit(2)).toDF(
        "order_id", "round_id", "stop_no"
    )
    while True:
        ancestors = stops.toDF("round_id", "earlier", "earlier_no")
        joined = materialize_as_parquet(
            stops.join(ancestors, "round_id", "left"), "stops"
        )
        if joined.where(F.col("earlier").isNotNull()).isEmpty():
            return stops
        stops = joined.select(
            "order_id",
            F.coalesce("earlier", "round_id").alias("round_id"),
            (F.col("stop_no") + F.coalesce(F.col("earlier_no") - 1, F.lit(0))).alias(
                "stop_no"
            ),
        )
