"""Spatiotemporal joins between DataFrames with ``lat``, ``lon`` and ``event_time`` columns.

Each point is assigned to one box of a grid over ECEF coordinates and time, and each probe is
replicated only to the few boxes that overlap its search bounds. The poles and the antimeridian
need no special handling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import geo
from waybill.operators.rows import union_by_name, top_per_key
from waybill.operators.skew import SaltPlan, count_rows_by_key
from waybill.session import materialize

PAIRS_PER_SALT = 100_000
# If any box has more probes than this, the nearest-neighbour search starts with a smaller radius.
DENSE_PROBE_THRESHOLD = 64


@dataclass(frozen=True)
class SearchBounds:
    """The search radius (``radius_m``) and time window (``before_s``, ``after_s``) of a probe.

    Grid boxes are ``box_scale`` times as wide as the search range. Wider boxes mean less probe
    replication but more candidate points per probe.
    """

    radius_m: float
    before_s: int = 0
    after_s: int = 0
    box_scale: int = 1

    def own_boxes(self, df: DataFrame, name: str) -> DataFrame:
        """Pack each row into the struct ``name``, keyed by the ``_box`` that contains it."""
        indices = (F.floor(F.col(axis) / size) for axis, size, _, _ in self._axes())
        return _to_spacetime_points(df, name).select(
            F.xxhash64(*indices).alias("_box"), name
        )

    def reached_boxes(self, df: DataFrame, name: str) -> DataFrame:
        """Pack each row into the struct ``name``, replicated for every ``_box`` in its range."""
        exploded = _to_spacetime_points(df, name)
        for axis, size, before, after in self._axes():
            first, last = (
                F.floor((F.col(axis) + offset) / size) for offset in (-before, after)
            )
            exploded = exploded.withColumn(axis, F.explode(F.sequence(first, last)))
        return exploded.select(F.xxhash64(*"xyzt").alias("_box"), name)

    def _axes(self) -> list[tuple[str, float, float, float]]:
        """Return each axis with its box size and its backward and forward search range."""
        # A chord is never longer than its arc; add 1 mm of tolerance for floating-point error.
        radius_m = self.radius_m + 0.001
        window_s = max(self.before_s + self.after_s, 1)
        spatial_axes = [
            (axis, 2 * radius_m * self.box_scale, radius_m, radius_m) for axis in "xyz"
        ]
        return [
            *spatial_axes,
            ("t", window_s * self.box_scale, self.before_s, self.after_s),
        ]


def _to_spacetime_points(df: DataFrame, name: str) -> DataFrame:
    position = geo.to_ecef(F.col("lat"), F.col("lon"))
    return df.select(F.struct("*"), *position, F.unix_seconds("event_time")).toDF(
        name, *"xyzt"
    )


def proximity_join(
    probes: DataFrame, points: DataFrame, bounds: SearchBounds
) -> DataFrame:
    """Return each ``probe`` and ``point`` pair within ``bounds`` once, with its ``distance_m``."""
    probe, point = F.col("probe"), F.col("point")
    point_boxes = bounds.own_boxes(points, "point")
    probe_boxes = bounds.reached_boxes(probes, "probe")
    time_diff_s = F.unix_seconds(point["event_time"]) - F.unix_seconds(
        probe["event_time"]
    )
    box_counts = count_rows_by_key("_box", points=point_boxes, probes=probe_boxes)
    return (
        SaltPlan(box_counts, "_box", PAIRS_PER_SALT, F.col("points") * F.col("probes"))
        .join(point_boxes, probe_boxes, "inner")
        .filter(time_diff_s.between(-bounds.before_s, bounds.after_s))
        .select(probe, point, geo.point_distance_m(probe, point).alias("distance_m"))
        .filter(F.col("distance_m") <= bounds.radius_m)
    )


def nearest_join(
    probes: DataFrame,
    points: DataFrame,
    bounds: SearchBounds,
    key: str,
    k: int,
    eligible: Column,
    ties: Sequence[str],
) -> DataFrame:
    """Return the ``k`` nearest eligible points per unique probe ``key``, ranked by ``nearness``.

    In dense areas, nearly all pairs from a full-radius search would be discarded. The search
    therefore starts with a radius sized for the densest box, and quadruples it for the probes that
    still have fewer than ``k`` matches.
    """

    def find_nearest(probes: DataFrame, radius_m: float) -> DataFrame:
        pairs = proximity_join(
            probes, points, replace(bounds, radius_m=radius_m)
        ).filter(eligible)
        candidates = pairs.select(f"probe.{key}", "point", "distance_m")
        return top_per_key(candidates, [key], ["distance_m", *ties], k, "nearness")

    probes, results = materialize(probes), []
    max_density = (
        bounds.own_boxes(probes, "probe")
        .groupBy("_box")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    for level in range(
        math.ceil(math.log((max_density or 1) / DENSE_PROBE_THRESHOLD, 16)), 0, -1
    ):
        matches = materialize(find_nearest(probes, bounds.radius_m / 4**level))
        completed_keys = matches.filter(F.col("nearness") == k).select(key)
        results.append(matches.join(completed_keys, key, "left_semi"))
        probes = materialize(probes.join(completed_keys, key, "left_anti"))
    return union_by_name([*results, find_nearest(probes, bounds.radius_m)])
