"""Graph analytics on map grid cells: hotspots, traffic centrality and travel times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import geo
from waybill.functions.numbers import total
from waybill.operators import graphs
from waybill.session import materialize

HOTSPOT_CELLS_PER_DEGREE = 1000
MIN_HOTSPOT_FIXES = 5
MIN_WAITING_SITE_STOPS = 5

TRAFFIC_CELLS_PER_DEGREE = 100
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

TRAVEL_TIME_CELLS_PER_DEGREE = 500
# Each task searches paths within a tile of 128 by 128 cells.
TILE_BITS = 7
# The low bits of a path's cost store its hop count, so travel time ties go to fewer hops.
HOP_BITS = 26


def _cell_coordinate_columns(cell_column: str, prefix: str = "cell") -> list[Column]:
    y, x = geo.cell_coordinates(F.col(cell_column))
    return [y.alias(f"{prefix}_y"), x.alias(f"{prefix}_x")]


def _get_cell_transitions(steps: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the plausible steps from a ``source`` cell to a different ``target`` cell."""
    source = geo.cell_id(F.col("previous.lat"), F.col("previous.lon"), cells_per_degree)
    target = geo.cell_id(F.col("lat"), F.col("lon"), cells_per_degree)
    transitions = steps.filter(F.col("plausible") & (source != target))
    return transitions.select(source.alias("source"), target.alias("target"), "step_s")


def _label_connected_cells(cells: DataFrame) -> DataFrame:
    """Label each cell (``node``) with the smallest id in its component of adjacent cells."""
    # Use the cell itself and half of its neighbours; the other half are covered by symmetry.
    offsets = [
        geo.cell_offset(y, x) for y, x in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ]
    neighbours = F.explode(F.array(*(F.col("node") + offset for offset in offsets)))
    candidate_edges = cells.select(
        F.col("node").alias("source"), neighbours.alias("target")
    )
    edges = candidate_edges.join(
        cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    return graphs.connected_components(edges)


def find_hotspot_regions(fixes: DataFrame) -> DataFrame:
    """Find cells with at least ``MIN_HOTSPOT_FIXES`` fixes and label their contiguous regions."""
    cell = geo.cell_id(F.col("lat"), F.col("lon"), HOTSPOT_CELLS_PER_DEGREE).alias(
        "node"
    )
    fix_counts = fixes.groupBy(cell).agg(F.count("*").alias("fixes"))
    hotspots = materialize(fix_counts.filter(F.col("fixes") >= MIN_HOTSPOT_FIXES))
    return hotspots.join(
        graphs.with_component_size(_label_connected_cells(hotspots)), "node"
    ).select(
        *_cell_coordinate_columns("node"),
        "fixes",
        *_cell_coordinate_columns("component", "region"),
        F.col("size").alias("region_cells"),
    )


def find_waiting_sites(stops: DataFrame) -> DataFrame:
    """Find sites where couriers often stop, such as yards, and the total wait time at each."""
    cell = geo.cell_id(F.col("lat"), F.col("lon"), HOTSPOT_CELLS_PER_DEGREE).alias(
        "node"
    )
    sums = [F.sum(name).alias(name) for name in ("lat", "lon", "stops", "waited_s")]
    measures = [*sums, F.max("longest_s").alias("longest_s")]
    duration_s = F.col("duration_s")
    waits = stops.withColumns(
        {"stops": F.lit(1), "waited_s": duration_s, "longest_s": duration_s}
    )
    site_cells = materialize(
        waits.groupBy(cell)
        .agg(*measures)
        .filter(F.col("stops") >= MIN_WAITING_SITE_STOPS)
    )
    return (
        site_cells.join(_label_connected_cells(site_cells), "node")
        .groupBy(*_cell_coordinate_columns("component", "site"))
        .agg(*measures)
        .withColumns({axis: F.col(axis) / F.col("stops") for axis in ("lat", "lon")})
    )


def rank_cells_by_traffic(steps: DataFrame) -> DataFrame:
    """Score each cell's traffic centrality using PageRank over cell transitions."""
    transitions = _get_cell_transitions(steps, TRAFFIC_CELLS_PER_DEGREE)
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    node, weight = F.col("node"), F.col("weight")
    traffic = (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy(node)
        .agg(
            total(F.when(node == F.col("target"), weight)).alias("moves_in"),
            total(F.when(node == F.col("source"), weight)).alias("moves_out"),
        )
    )
    ranked = traffic.join(
        graphs.page_rank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING), "node"
    )
    return ranked.select(
        *_cell_coordinate_columns("node"), "moves_in", "moves_out", "score"
    )


def compute_travel_time_from_pickups(
    steps: DataFrame, located_events: DataFrame
) -> DataFrame:
    """Compute the shortest observed travel time from any pickup point to each reachable cell."""
    edges = (
        _get_cell_transitions(steps, TRAVEL_TIME_CELLS_PER_DEGREE)
        .groupBy("source", "target")
        .agg((F.shiftleft(F.min("step_s"), HOP_BITS) + 1).alias("cost"))
    )
    pickups = located_events.filter(
        (F.col("status") == "picked_up") & F.col("lat").isNotNull()
    )
    cell = geo.cell_id(F.col("lat"), F.col("lon"), TRAVEL_TIME_CELLS_PER_DEGREE)

    def get_tile_id(node: Column) -> Column:
        y, x = geo.cell_coordinates(node)
        return geo.cell_offset(
            F.shiftright(y, TILE_BITS).cast("long"), F.shiftright(x, TILE_BITS)
        )

    return graphs.cheapest_paths(
        edges, pickups.select(cell.alias("node")), get_tile_id
    ).select(
        *_cell_coordinate_columns("node"),
        F.shiftright("cost", HOP_BITS).alias("travel_s"),
        F.col("cost").bitwiseAND(2**HOP_BITS - 1).cast("int").alias("hops"),
    )
