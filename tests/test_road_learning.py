"""Tests that learning the road network per tile matches learning it over the whole map."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from waybill.functions.geo import cell_offset
from waybill.models import roads
from waybill.operators.rows import create_small_table

STEP_SCHEMA = "previous struct<lat: double, lon: double>, lat double, lon double, is_straight boolean"


def test_segments_span_tile_boundaries_and_partitions_scale_with_samples(
    spark, monkeypatch
):
    rng = random.Random(1)
    samples = defaultdict(list)
    ride_counts = Counter()
    lines = [[round(rng.uniform(-0.02, 0.02), 4) for _ in range(4)] for _ in range(400)]
    for lat, lon, end_lat, end_lon in lines:
        dlat, dlon = end_lat - lat, end_lon - lon
        num_intervals = math.floor(max(abs(dlat), abs(dlon)) * 2000) + 1
        points = [
            (lat + dlat * (n / num_intervals), lon + dlon * (n / num_intervals))
            for n in range(num_intervals + 1)
        ]
        nodes = [
            cell_offset(math.floor(y * 2000), math.floor(x * 2000)) + 2**31
            for y, x in points
        ]
        ride_counts.update((min(a, b), max(a, b)) for a, b in pairwise(nodes) if a != b)
        for node, point in zip(nodes, points):
            samples[node].append(point)
    expected = sorted(
        (*edge, count)
        for edge, count in ride_counts.items()
        if count >= roads.MIN_RIDES
    )

    monkeypatch.setattr(roads, "SAMPLES_PER_TASK", 1000, raising=False)
    steps = [({"lat": lat, "lon": lon}, *end, True) for lat, lon, *end in lines]
    segments = roads.learn_segments(create_small_table(spark, steps, STEP_SCHEMA))
    rows = sorted(segments.collect())
    assert [(row.node_a, row.node_b, row.rides) for row in rows] == expected
    centroids = [
        [*np.mean(samples[a], 0), *np.mean(samples[b], 0)] for a, b, _ in expected
    ]
    assert np.allclose([row[2:6] for row in rows], centroids, rtol=0, atol=1e-12)
    assert segments.rdd.getNumPartitions() >= sum(map(len, samples.values())) / 1000
