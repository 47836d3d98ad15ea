"""Courier utilisation per shift, split by load: empty, single order or multiple (stacked)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.analytics.tracks import COURIER_KEYS, as_periods, plausible_or_zero
from waybill.functions.times import seconds_between
from waybill.operators.rows import union_by_name
from waybill.operators.timelines import (
    BLOCK,
    merge_adjacent_periods,
    time_block,
    with_running,
)
from waybill.session import materialize

# Minimum number of orders on board for each load state.
_LOAD_THRESHOLDS = {"loaded": 1, "stacked": 2}


def compute_courier_utilisation(milestones: DataFrame, steps: DataFrame) -> DataFrame:
    """Break down each shift's duration and distance by the number of orders on board.

    Each fix gets the courier's cumulative time with at least one order and with at least two.
    Shift durations are differences of these totals, so overlapping orders cause no row fan-out.
    """
    epoch_s = F.col("second")
    fixes = steps.withColumns(
        {"second": F.unix_seconds("event_time"), "is_fix": F.lit(True)}
    )
    sums, maxima = {}, {}
    for state in _LOAD_THRESHOLDS:
        sums |= {f"{state}_runs": F.col(state), f"{state}_base": F.col(state) * epoch_s}
        cumulative_s = F.col(f"{state}_runs") * epoch_s - F.col(f"{state}_base")
        maxima |= {f"{state}_last": cumulative_s, f"{state}_minus_first": -cumulative_s}
    timeline = union_by_name(
        [
            fixes,
            _compute_load_transitions(milestones).withColumn("is_fix", F.lit(False)),
        ]
    )
    fixes_with_totals = with_running(
        timeline, COURIER_KEYS, ["second", "is_fix"], sums=sums
    ).filter("is_fix")

    step_m = plausible_or_zero("step_m")
    is_loaded = F.col("loaded_runs")
    distances = {"empty_m": step_m * (1 - is_loaded), "loaded_m": step_m * is_loaded}
    periods = as_periods(fixes_with_totals, **distances, **maxima)
    loaded_s, stacked_s = (
        F.col(f"{name}_last") + F.col(f"{name}_minus_first")
        for name in _LOAD_THRESHOLDS
    )
    return merge_adjacent_periods(
        periods, COURIER_KEYS, list(distances), list(maxima)
    ).select(
        "courier_id",
        "started_at",
        "ended_at",
        (seconds_between("started_at", "ended_at") - loaded_s).alias("empty_s"),
        (loaded_s - stacked_s).alias("single_s"),
        stacked_s.alias("stacked_s"),
        *distances,
    )


def _compute_load_transitions(milestones: DataFrame) -> DataFrame:
    """Return load changes per ``second``, with 1 or -1 when a load state is entered or exited."""
    start_s = F.unix_seconds("picked_up_at")
    stop_s = F.unix_seconds(F.least("delivered_at", "cancelled_at"))
    deltas = F.explode(F.create_map(start_s, F.lit(1), stop_s, F.lit(-1))).alias(
        "second", "change"
    )
    changes = materialize(
        milestones.filter(F.col("courier_id").isNotNull() & (start_s < stop_s))
        .select("courier_id", deltas)
        .groupBy("courier_id", "second", time_block(F.col("second")).alias(BLOCK))
        .agg(F.sum("change").alias("change"))
    )

    def detect_transition(threshold: int) -> Column:
        after = F.col("load")
        before = F.col("load") - F.col("change")
        return (after >= threshold).cast("int") - (before >= threshold).cast("int")

    loads = with_running(
        changes, COURIER_KEYS, ["second"], sums={"load": F.col("change")}
    )
    return loads.withColumns(
        {
            state: detect_transition(threshold)
            for state, threshold in _LOAD_THRESHOLDS.items()
        }
    )
