"""Shortest paths for large numbers of short trips on a road network whose nodes are grid cells."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import geo
from waybill.session import materialize, materialize_as_parquet

# Widths in cells. Trips are routed per tile, and segments are joined to tiles by smaller patches.
TILE_CELLS = 128
PATCH_CELLS = 16

_SEGMENT_COLUMNS = ["node_a", "lat_a", "lon_a", "node_b", "lat_b", "lon_b", "length_m"]
_STATES_PER_PASS = 2_000_000
_PATH_SCHEMA = (
    "source long, target long, first_lat double, first_lon double, "
    "last_lat double, last_lon double, between_m double"
)


def shortest_paths(
    trips: DataFrame, segments: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Return each trip's ``first_via`` and ``last_via`` nodes and their path distance ``between_m``.

    A trip is omitted if its endpoints are adjacent or no path fits within its ``budget_m``. Trips
    are grouped by the tile of their midpoint. Each tile receives one copy of every segment that
    any of its trips could use within budget.
    """
    source, target, node = (
        geo.cell_coordinates(F.col(c)) for c in ("source", "target", "node_a")
    )
    mid_y, mid_x = ((a + b) / 2 for a, b in zip(source, target))
    lon_scale = F.greatest(F.cos(F.radians(source[0] / cells_per_degree)), F.lit(0.1))
    # Every point on a path is within half the path's length of the trip's midpoint.
    radius_cells = F.col("budget_m") * cells_per_degree / (2 * geo.METRES_PER_DEGREE)
    radius_y = radius_cells + 2
    radius_x = radius_cells / lon_scale + 2
    trips = materialize(trips).withColumn("tile", geo.tile_id(mid_y, mid_x, TILE_CELLS))
    bbox = (mid_y - radius_y, mid_y + radius_y), (mid_x - radius_x, mid_x + radius_x)
    patches = (
        geo.explode_tiles(trips, "patch", *bbox, PATCH_CELLS)
        .select("patch", "tile")
        .distinct()
    )
    tiled_segments = (
        segments.withColumn("patch", geo.tile_id(*node, PATCH_CELLS))
        .join(materialize_as_parquet(patches, "patches"), "patch")
        .select("tile", *_SEGMENT_COLUMNS)
    )
    paths = (
        trips.groupBy("tile")
        .cogroup(tiled_segments.groupBy("tile"))
        .applyInPandas(_route_tile, _PATH_SCHEMA)
    )
    via_columns = (
        F.expr(f"struct({end}_lat AS lat, {end}_lon AS lon) AS {end}_via")
        for end in ("first", "last")
    )
    return paths.select("source", "target", *via_columns, "between_m")


def _route_tile(trips: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
    endpoints = [
        segments["node_a"],
        segments["node_b"],
        trips["source"],
        trips["target"],
    ]
    codes, nodes = pd.factorize(np.concatenate(endpoints), sort=True)
    a, b, source, target = np.split(
        codes, np.cumsum([len(end) for end in endpoints[:-1]])
    )
    coords = np.zeros((len(nodes), 2))
    coords[a], coords[b] = segments[["lat_a", "lon_a"]], segments[["lat_b", "lon_b"]]
    length_m = np.tile(segments["length_m"], 2)
    budget_m = trips["budget_m"].to_numpy()
    adjacency = _build_adjacency(np.append(a, b), np.append(b, a), length_m, len(nodes))

    origins, origin_idx = np.unique(source, return_inverse=True)
    budgets = trips["budget_m"].groupby(origin_idx).max().to_numpy()
    chunk_size = max(_STATES_PER_PASS // len(nodes), 1)
    paths = []
    for start in range(0, len(origins), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances, first_via, last_via = _relax_from_origins(
            origins[chunk], budgets[chunk], *adjacency
        )
        trip_idx = np.flatnonzero(origin_idx // chunk_size == start // chunk_size)
        row, end = origin_idx[trip_idx] - start, target[trip_idx]
        is_routed = (distances[row, end] <= budget_m[trip_idx]) & (
            first_via[row, end] != end
        )
        trip_idx, row, end = trip_idx[is_routed], row[is_routed], end[is_routed]
        first = first_via[row, end]
        last = last_via[row, end]
        between_m = distances[row, last] - distances[row, first]
        columns = [
            nodes[source[trip_idx]],
            nodes[end],
            *coords[first].T,
            *coords[last].T,
            between_m,
        ]
        paths.append(pd.DataFrame(dict(enumerate(columns))))
    return pd.concat(paths)


def _build_adjacency(
    start: np.ndarray, end: np.ndarray, length_m: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build neighbour and edge length arrays with a row per node, padding lengths with infinity."""
    slot = pd.Series(start).groupby(start).cumcount().to_numpy()
    shape = size, slot.max(initial=0) + 1
    neighbours = np.zeros(shape, np.int64)
    lengths = np.full(shape, np.inf)
    neighbours[start, slot], lengths[start, slot] = end, length_m
    return neighbours, lengths


def _relax_from_origins(
    origins: np.ndarray,
    budgets: np.ndarray,
    neighbours: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return origin-by-node matrices of shortest distance in metres, first hop and predecessor.

    The search is vectorized across origins. Each iteration relaxes the outgoing edges of the nodes
    whose distance just decreased, up to their origin's distance budget.
    """
    distances = np.full((len(origins), len(neighbours)), np.inf)
    first_via, last_via = np.zeros((2, *distances.shape), np.int32)
    row, node = np.arange(len(origins)), origins
    distances[row, node] = 0
    while len(row):
        next_node = neighbours[node]
        candidate_m = distances[row, node, None] + lengths[node]
        is_improved = (candidate_m <= budgets[row, None]) & (
            candidate_m < distances[row[:, None], next_node]
        )
        idx = np.nonzero(is_improved)[0]
        row = row[idx]
        node = node[idx]
        next_node = next_node[is_improved]
        candidate_m = candidate_m[is_improved]
        state = row * len(neighbours) + next_node
        sort_order = np.lexsort((node, candidate_m))
        best = sort_order[np.unique(state[sort_order], return_index=True)[1]]
        row = row[best]
        node = node[best]
        next_node = next_node[best]
        first_via[row, next_node] = np.where(
            node == origins[row], next_node, first_via[row, node]
        )
        distances[row, next_node], last_via[row, next_node], node = (
            candidate_m[best],
            node,
            next_node,
        )
    return distances, first_via, last_via
