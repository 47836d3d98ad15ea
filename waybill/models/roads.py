"""Infer a road network from GPS tracks and compute riding distances along it.

GPS fixes are hundreds of metres apart, so the line between two often cuts a corner. However, a step
with the same heading as an adjacent step does follow a road. Those steps are rasterized onto a fine
grid: each cell crossed becomes a node at the centroid of its samples, and consecutive cells form a
segment. Fixes are snapped to the nearest segment, and turning steps are measured along the
shortest path between their endpoints.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.analytics import tracks
from waybill.functions import geo, numbers
from waybill.models.routing import shortest_paths
from waybill.models.snapping import snap_batches
from waybill.operators.rows import union_by_name
from waybill.operators.skew import SALT, SaltPlan
from waybill.operators.timelines import BLOCK
from waybill.session import materialize, materialize_with_metrics, task_count

# Grid cells are about 55 m across.
CELLS_PER_DEGREE = 2000
# Shorter steps have no reliable heading and are too short to cut a corner.
MIN_MOVE_M = 60
MAX_BEND_DEGREES = 6
MIN_RIDES = 2
SNAP_RADIUS_M = 30
# A path above this multiple of the straight-line distance indicates a missing road, not a detour.
MAX_DETOUR_RATIO = 1.6
# Tile width in cells. Rows are shuffled by tile and exploded into cells only after the shuffle.
TILE_CELLS = 32
SAMPLES_PER_TASK = 500_000
FIXES_PER_SALT = 200_000


def with_straightness(steps: DataFrame) -> DataFrame:
    """Add ``is_straight``: whether a plausible move keeps the previous or next move's heading."""
    north = F.col("lat") - F.col("previous.lat")
    delta_lon = F.col("lon") - F.col("previous.lon")
    east = delta_lon * F.cos(F.radians("lat"))
    is_move = F.col("plausible") & (F.col("step_m") >= MIN_MOVE_M)
    # A step across the antimeridian would be rasterized the long way around the globe.
    can_rasterize = F.abs(delta_lon) < 1
    heading = F.col("heading")
    window = Window.partitionBy("courier_id", BLOCK).orderBy("event_time")
    prev_heading = F.lag(heading).over(window)
    next_heading = F.lead(heading).over(window)
    similarity = F.greatest(
        F.cos(heading - prev_heading), F.cos(heading - next_heading)
    )
    is_straight = similarity >= math.cos(math.radians(MAX_BEND_DEGREES))
    return (
        steps.withColumn(
            "heading", F.when(is_move & can_rasterize, F.atan2(east, north))
        )
        .withColumn(
            "is_straight", F.when(heading.isNotNull(), is_straight.eqNullSafe(True))
        )
        .drop("heading", BLOCK)
    )


def learn_segments(steps: DataFrame) -> DataFrame:
    """Infer road segments from straight steps, with their endpoints, length and ``rides`` count.

    Each segment is aggregated in the tile of its ``node_a``, so the steps are shuffled only once.
    """
    endpoint = F.col("end")
    endpoint_window = Window.partitionBy("tile", "end")

    def node_sum(name: str) -> Column:
        return F.sum(F.when(endpoint == F.col("node"), F.col(name)))

    centroid = {
        axis: node_sum(axis).over(endpoint_window)
        / node_sum("rides").over(endpoint_window)
        for axis in ("lat", "lon")
    }
    coords = {
        f"{axis}_{side}": F.max(F.when(endpoint == F.col(f"node_{side}"), F.col(axis)))
        for side in "ab"
        for axis in centroid
    }
    owner_tile = geo.tile_id(*geo.cell_coordinates(F.col("node_a")), TILE_CELLS)
    return (
        _cell_transitions(steps)
        .withColumn("end", F.explode(F.array_distinct(F.array("node", "next"))))
        .withColumns(centroid)
        .withColumns(
            {"node_a": F.least("node", "next"), "node_b": F.greatest("node", "next")}
        )
        .filter((F.col("node") != F.col("next")) & (F.col("tile") == owner_tile))
        .groupBy("tile", "node_a", "node_b")
        .agg(
            *(coord.alias(name) for name, coord in coords.items()),
            node_sum("rides").alias("rides"),
        )
        .filter(F.col("rides") >= MIN_RIDES)
        .withColumn("length_m", geo.distance_m(*map(F.col, coords)))
        .select("node_a", "node_b", *coords, "length_m", "rides")
    )


def _cell_transitions(steps: DataFrame) -> DataFrame:
    """Aggregate samples by ``node`` and ``next`` cell within each ``tile`` and its halo."""
    start = {axis: F.col(f"start_{axis}") for axis in ("lat", "lon")}
    delta_lat = F.col("lat") - start["lat"]
    delta_lon = F.col("lon") - start["lon"]
    # Space samples less than a cell apart so consecutive ones fall in the same or adjacent cells.
    num_intervals = (
        F.floor(F.greatest(F.abs(delta_lat), F.abs(delta_lon)) * CELLS_PER_DEGREE) + 1
    )
    # A segment ends in an adjacent cell, or one cell further due to rounding.
    halo_cells = 2

    def interpolate(index: Column) -> tuple[Column, Column]:
        fraction = F.least(index / F.col("parts"), F.lit(1.0))
        return start["lat"] + delta_lat * fraction, start["lon"] + delta_lon * fraction

    def is_in_padded_tile(degrees: Column, tile: Column) -> Column:
        cell = geo.cell_index(degrees, CELLS_PER_DEGREE)
        return (cell - tile * TILE_CELLS).between(
            -halo_cells, TILE_CELLS - 1 + halo_cells
        )

    start_columns = (F.col("previous")[axis].alias(f"start_{axis}") for axis in start)
    straight_steps, sample_count = materialize_with_metrics(
        steps.filter("is_straight").select(*start_columns, "lat", "lon"),
        numbers.total(num_intervals + 1),
    )
    # Size partitions explicitly: AQE cannot account for rows exploded after the shuffle.
    num_partitions = max(
        task_count(steps.sparkSession), math.ceil(sample_count / SAMPLES_PER_TASK)
    )
    margin = F.lit((halo_cells + 0.01) / CELLS_PER_DEGREE)
    spans = (_cell_span(f"start_{axis}", axis, margin) for axis in start)
    lat, lon = interpolate(F.col("number"))
    tile_y, tile_x = geo.cell_coordinates(F.col("tile"))
    return (
        geo.explode_tiles(straight_steps, "tile", *spans, TILE_CELLS)
        .repartition(num_partitions, "tile")
        .withColumn("parts", num_intervals)
        .withColumn("number", F.explode(F.sequence(F.lit(0), "parts")))
        .filter(is_in_padded_tile(lat, tile_y) & is_in_padded_tile(lon, tile_x))
        .groupBy(
            "tile",
            geo.cell_id(lat, lon, CELLS_PER_DEGREE).alias("node"),
            geo.cell_id(*interpolate(F.col("number") + 1), CELLS_PER_DEGREE).alias(
                "next"
            ),
        )
        .agg(
            F.sum(lat).alias("lat"),
            F.sum(lon).alias("lon"),
            F.count("*").alias("rides"),
        )
    )


def _cell_span(a: str, b: str, margin: Column) -> tuple[Column, Column]:
    """Return the first and last cell index spanning two coordinates, padded by ``margin``."""
    low = F.least(a, b) - margin
    high = F.greatest(a, b) + margin
    return geo.cell_index(low, CELLS_PER_DEGREE), geo.cell_index(high, CELLS_PER_DEGREE)


def match_tracks(steps: DataFrame, segments: DataFrame) -> DataFrame:
    """Map-match each fix to a nearby road, if any, and compute the ``riding_m`` of its step.

    When ``is_routed`` is true, the distance follows the road network. Otherwise it is the
    straight-line distance, or null for an implausible step.
    """
    join_keys = [*tracks.COURIER_KEYS, "event_time"]
    is_turn = F.col("is_straight").eqNullSafe(False)
    # Only turns need their starting road. Snapping their start points again avoids re-sorting all
    # fixes into track order.
    starts = steps.filter(is_turn).select(*join_keys, "previous.lat", "previous.lon")
    points = union_by_name(
        [steps.drop("previous", "step_s"), starts.withColumn("is_start", F.lit(True))]
    )
    snapped = materialize(with_nearest_road(points, segments))
    fixes = snapped.filter(F.isnull("is_start"))
    road = F.col("road")
    origin = F.col("origin")
    origins = snapped.filter("is_start").select(
        *join_keys, F.struct("road.node", "road.lat", "road.lon").alias("origin")
    )
    endpoints = {"source": origin["node"], "target": road["node"]}
    turns = materialize(fixes.filter(is_turn).join(origins, join_keys)).withColumns(
        endpoints
    )
    needs_routing = (F.col("source") != F.col("target")).eqNullSafe(True)
    turns, unrouted = turns.filter(needs_routing), [
        turns.filter(~needs_routing),
        fixes.filter(~is_turn),
    ]
    trips = turns.groupBy("source", "target").agg(
        (MAX_DETOUR_RATIO * F.max("step_m")).alias("budget_m")
    )
    paths = shortest_paths(trips, segments, CELLS_PER_DEGREE)
    routed_m = (
        geo.point_distance_m(origin, F.col("first_via"))
        + F.col("between_m")
        + geo.point_distance_m(F.col("last_via"), road)
    )
    is_routed = (routed_m <= MAX_DETOUR_RATIO * F.col("step_m")).eqNullSafe(True)
    riding_m = F.greatest(F.when(is_routed, routed_m), "step_m")
    return union_by_name(
        [turns.join(paths, ["source", "target"], "left"), *unrouted]
    ).select(
        "courier_id",
        *tracks.FIX_COLUMNS,
        "road.node_a",
        "road.node_b",
        road["lat"].alias("road_lat"),
        road["lon"].alias("road_lon"),
        "road.offset_m",
        F.when(F.col("plausible"), F.col("step_m")).alias("straight_m"),
        F.when(F.col("plausible"), riding_m).alias("riding_m"),
        is_routed.alias("is_routed"),
    )


def with_nearest_road(fixes: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``road`` to each fix: the nearest point on the network, with its segment and node.

    Fixes and segments are co-partitioned by tile, and skewed tiles are salted. Each fix is compared
    only with segments whose bounding box covers its cell, and a node has at most eight segments.
    """
    segment = F.col("segment")
    fraction = F.col("along")
    lat_margin = F.lit(SNAP_RADIUS_M / geo.METRES_PER_DEGREE)
    lon_margin = lat_margin / F.greatest(F.cos(F.radians("segment.lat_a")), F.lit(0.1))
    y_span = _cell_span("segment.lat_a", "segment.lat_b", lat_margin)
    x_span = _cell_span("segment.lon_a", "segment.lon_b", lon_margin)
    cell = [
        geo.cell_index(F.col("fix")[axis], CELLS_PER_DEGREE) for axis in ("lat", "lon")
    ]

    segment_struct = F.struct(
        "node_a", "node_b", "lat_a", "lon_a", "lat_b", "lon_b"
    ).alias("segment")
    tiled_segments = geo.explode_tiles(
        segments.select(segment_struct), "tile", y_span, x_span, TILE_CELLS
    )
    points = fixes.select(F.struct("*").alias("fix"))
    points = points.withColumn("tile", geo.tile_id(*cell, TILE_CELLS))
    salt_plan = SaltPlan(points, "tile", FIXES_PER_SALT)
    partitioned = (
        union_by_name([salt_plan.copy(tiled_segments), salt_plan.deal(points)])
        .repartition("tile", SALT)
        .sortWithinPartitions("tile", SALT, segment.isNull())
        .select(
            "fix",
            segment,
            F.array(*cell).alias("cell"),
            F.array(*y_span, *x_span).alias("box"),
        )
    )
    output_schema = (
        StructType(partitioned.schema.fields[:2])
        .add("along", "double")
        .add("offset_m", "double")
    )

    def interpolate(axis: str) -> Column:
        a, b = segment[f"{axis}_a"], segment[f"{axis}_b"]
        return (a + fraction * (b - a)).alias(axis)

    road = F.struct(
        "offset_m",
        "segment.node_a",
        "segment.node_b",
        F.when(fraction < 0.5, segment["node_a"])
        .otherwise(segment["node_b"])
        .alias("node"),
        interpolate("lat"),
        interpolate("lon"),
    )
    return partitioned.mapInArrow(
        partial(snap_batches, within_m=SNAP_RADIUS_M), output_schema
    ).select("fix.*", F.when(segment.isNotNull(), road).alias("road"))
