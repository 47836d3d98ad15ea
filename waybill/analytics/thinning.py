"""Douglas-Peucker track simplification, using time-synchronised distance as the error metric."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.tracks import with_shift_start
from waybill.functions import geo
from waybill.operators.groups import map_sorted_groups
from waybill.operators.rows import union_by_name
from waybill.operators.skew import lookup_join
from waybill.session import materialize

# A segment is the part of a shift between two retained fixes, keyed by start time ("stretch").
SEGMENT_KEYS = ["courier_id", "stretch"]
TOLERANCE_M = 50.0
# About three days at one fix per second.
MAX_TASK_FIXES = 250_000


def simplify_tracks(
    steps: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    max_task_fixes: int = MAX_TASK_FIXES,
) -> DataFrame:
    """Simplify each shift's track so that every original fix is within ``tolerance_m`` of it.

    Shifts too large for one task, such as those of an always-online account, are first split at
    their farthest fix using joins and aggregations. Both paths apply the same split rule, so the
    result is identical.
    """
    shift_start_s = F.unix_seconds("shift_started_at")
    pending = materialize(
        with_shift_start(steps).select(
            "courier_id",
            shift_start_s.alias("stretch"),
            shift_start_s.alias("shift"),
            F.unix_seconds("event_time").alias("t"),
            "lat",
            "lon",
        )
    )
    bounded_segments = []
    while not (
        oversized := _find_oversized_segments(pending, max(max_task_fixes, 2))
    ).isEmpty():
        bounded_segments.append(pending.join(oversized, SEGMENT_KEYS, "left_anti"))
        pending = materialize(
            _split_at_farthest_fix(pending.join(oversized, SEGMENT_KEYS), tolerance_m)
        )

    simplified = map_sorted_groups(
        union_by_name([*bounded_segments, pending]),
        SEGMENT_KEYS,
        ["t"],
        partial(_simplify_segments, tolerance_m=tolerance_m),
        pending.schema.toDDL(),
    )
    return simplified.select(
        "courier_id",
        F.timestamp_seconds("t").alias("event_time"),
        "lat",
        "lon",
        F.timestamp_seconds("shift").alias("shift_started_at"),
    )


def _find_oversized_segments(fixes: DataFrame, max_fixes: int) -> DataFrame:
    """Return segments larger than ``max_fixes``, with their ``first`` and ``last`` fixes."""
    endpoints = (
        F.struct(
            agg("t").alias("t"),
            agg_by("lat", "t").alias("lat"),
            agg_by("lon", "t").alias("lon"),
        )
        for agg, agg_by in ((F.min, F.min_by), (F.max, F.max_by))
    )
    aggregated = fixes.groupBy(*SEGMENT_KEYS).agg(F.count("*"), *endpoints)
    segments = aggregated.toDF(*SEGMENT_KEYS, "fixes", "first", "last")
    return materialize(segments.where(F.col("fixes") > max_fixes))


def _split_at_farthest_fix(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Split each segment at its farthest fix, or keep only its endpoints if within tolerance."""
    t = F.col("t")
    first = F.col("first")
    last = F.col("last")
    split_t = F.col("cut")
    fraction = (t - first["t"]) / (last["t"] - first["t"])
    interpolated = (
        first[axis] + (last[axis] - first[axis]) * fraction for axis in ("lat", "lon")
    )
    is_interior = (t > first["t"]) & (t < last["t"])
    split_points = (
        fixes.where(is_interior)
        .withColumn("error", geo.distance_m(F.col("lat"), F.col("lon"), *interpolated))
        .where(F.col("error") > tolerance_m)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.max_by(t, F.struct("error", -t)).alias("cut"))
    )
    segment_ids = (
        F.when(t == split_t, F.array("stretch", split_t))
        .when(t > split_t, F.array(split_t))
        .otherwise(F.array("stretch"))
    )
    return (
        lookup_join(fixes, split_points, SEGMENT_KEYS, "left")
        .where(split_t.isNotNull() | ~is_interior)
        .select(
            "courier_id",
            F.explode(segment_ids).alias("stretch"),
            "shift",
            "t",
            "lat",
            "lon",
        )
    )


def _simplify_segments(
    fixes: pd.DataFrame, starts: np.ndarray, tolerance_m: float
) -> pd.DataFrame:
    """Simplify a batch of segments; each vectorised pass splits all those exceeding tolerance."""
    t, lat, lon = (fixes[name].to_numpy() for name in ("t", "lat", "lon"))
    first = starts
    last = np.append(starts[1:], len(fixes)) - 1
    keep_mask = np.zeros(len(fixes), dtype=bool)
    keep_mask[last] = True
    # A split point also ends the previous segment, so emit it only there to avoid a duplicate.
    keep_mask[first] = (fixes["stretch"] == fixes["shift"]).to_numpy()[first]
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        left, right = np.repeat(first, sizes), np.repeat(last, sizes)
        interior = left + 1 + np.arange(len(left)) - np.repeat(offsets, sizes)
        fraction = (t[interior] - t[left]) / (t[right] - t[left])
        interpolated = (
            axis[left] + (axis[right] - axis[left]) * fraction for axis in (lat, lon)
        )
        error = geo.array_distance_m(lat[interior], lon[interior], *interpolated)
        max_error = np.maximum.reduceat(error, offsets)
        split_idx = np.minimum.reduceat(
            np.where(error == np.repeat(max_error, sizes), interior, right), offsets
        )
        needs_split = max_error > tolerance_m
        keep_mask[split_idx[needs_split]] = True
        first = np.append(first[needs_split], split_idx[needs_split])
        last = np.append(split_idx[needs_split], last[needs_split])
    return fixes[keep_mask]
