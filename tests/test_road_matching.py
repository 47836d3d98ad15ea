"""Tests that tiled snapping and routing miss no roads and limit road network replication."""

import itertools
import random

import numpy as np
import pytest

from waybill.functions.geo import METRES_PER_DEGREE, cell_offset
from waybill.models import roads, routing
from waybill.operators.rows import create_small_table

SEGMENT_SCHEMA = (
    "node_a long, lat_a double, lon_a double, node_b long, lat_b double, lon_b double, "
    "length_m double"
)


def make_node(y: int, x: int) -> tuple[int, float, float]:
    return cell_offset(y, x) + 2**31, (y + 0.5) / 2000, (x + 0.5) / 2000


def test_gps_fixes_snap_to_nearest_road_across_tiles_salts_and_batches(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(1)
    cells = rng.sample(list(itertools.product(range(-40, 40), repeat=2)), 1500)
    segments = [
        (*make_node(y, x), *make_node(y + 1, x + rng.randint(-1, 1)), 55.0)
        for y, x in cells
    ]
    fixes = [(rng.uniform(-0.02, 0.04), rng.uniform(-0.02, 0.02)) for _ in range(1000)]
    monkeypatch.setattr(roads, "FIXES_PER_SALT", 50, raising=False)
    rows = roads.with_nearest_road(
        create_small_table(spark, fixes, "lat double, lon double"),
        create_small_table(spark, segments, SEGMENT_SCHEMA),
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(fixes)

    _, lat_a, lon_a, _, lat_b, lon_b, _ = np.transpose(segments)
    for lat, lon, road in rows:
        lon_scale = np.cos(np.radians(lat))
        segment_vec = (lon_b - lon_a) * lon_scale + 1j * (lat_b - lat_a)
        fix_vec = (lon - lon_a) * lon_scale + 1j * (lat - lat_a)
        min_distance_m = (
            abs(fix_vec - (fix_vec / segment_vec).real.clip(0, 1) * segment_vec).min()
            * METRES_PER_DEGREE
        )
        assert (road is not None) == (min_distance_m <= roads.SNAP_RADIUS_M)
        if road:
            snap_distance_m = (
                np.hypot((road.lon - lon) * lon_scale, road.lat - lat)
                * METRES_PER_DEGREE
            )
            assert (road.offset_m, snap_distance_m) == pytest.approx(
                (min_distance_m, min_distance_m)
            )


def test_long_trip_does_not_inflate_segment_replication(spark, monkeypatch):
    nodes = [make_node(5, x) for x in range(1000)]
    original_route_tile = routing._route_tile
    segment_count = spark.sparkContext.accumulator(0)

    def count_and_route_tile(trips, segments):
        segment_count.add(len(segments))
        return original_route_tile(trips, segments)

    monkeypatch.setattr(routing, "_route_tile", count_and_route_tile)
    endpoints = [(x, x + 10) for x in range(0, 990, 10)] + [(300, 400)]
    trips = [(nodes[a][0], nodes[b][0], 60.0 * (b - a)) for a, b in endpoints]
    paths = routing.shortest_paths(
        create_small_table(spark, trips, "source long, target long, budget_m double"),
        create_small_table(
            spark,
            ((*a, *b, 56.0) for a, b in itertools.pairwise(nodes)),
            SEGMENT_SCHEMA,
        ),
        2000,
    ).collect()
    assert sorted(path.between_m for path in paths) == [
        56.0 * (b - a - 2) for a, b in endpoints
    ]
    assert segment_count.value < 1.5 * len(nodes)
