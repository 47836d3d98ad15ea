"""Score shifts for signals of GPS spoofing or false delivery reports.

Every signal also occurs in legitimate activity, so a shift is scored by how unlikely its signal
counts are given the fleet's baseline rates. One spike in a long shift scores low; many score high.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.analytics import tracks
from waybill.functions.geo import point_distance_m
from waybill.functions.numbers import total
from waybill.functions.times import seconds_between
from waybill.operators.rows import union_by_name
from waybill.operators.skew import lookup_join
from waybill.operators.timelines import merge_adjacent_periods, with_recent_previous
from waybill.session import materialize

# Maps each signal to the denominator column for its rate.
SIGNALS = {
    # Implausibly fast steps: a spoofed position, or several devices on one login.
    "jumps": "steps",
    # Steps of exactly zero metres, which are very unlikely given real GPS noise.
    "frozen_steps": "steps",
    # Deliveries reported with no GPS fix within five minutes.
    "unlocated_deliveries": "deliveries",
    # Deliveries reported from the pickup location.
    "unmoved_deliveries": "deliveries",
    # Deliveries reported before the pickup, or within a minute of it.
    "instant_deliveries": "deliveries",
}
SAME_LOCATION_RADIUS_M = 100
MIN_DELIVERY_S = 60
# Baseline rates are clamped so the score stays finite for a signal that never, or always, occurs.
MIN_RATE, MAX_RATE = 0.001, 0.5
# Scores are negative log probabilities, so this corresponds to one in 100,000 shifts.
ANOMALY_THRESHOLD = math.log(100_000)


def count_shift_signals(steps: DataFrame, located_events: DataFrame) -> DataFrame:
    """Count the steps, reported deliveries and occurrences of each signal per shift.

    Shifts are sessionized from both GPS fixes and status events, so every report with a courier id
    and a timestamp belongs to a shift, even if the courier's GPS was off all day.
    """
    step_conditions = {
        "steps": F.col("step_s").isNotNull(),
        "jumps": tracks.is_jump(),
        "frozen_steps": F.col("step_m") == 0,
    }
    report_conditions = {
        "deliveries": F.lit(True),
        "unlocated_deliveries": F.isnull("lat"),
        "unmoved_deliveries": point_distance_m(F.col("pickup"), F.struct("lat", "lon"))
        < SAME_LOCATION_RADIUS_M,
        "instant_deliveries": seconds_between("pickup.ts", "ts") < MIN_DELIVERY_S,
    }

    def select_flags(
        df: DataFrame, time_col: str, conditions: dict[str, Column]
    ) -> DataFrame:
        flags = (
            condition.cast("int").alias(name) for name, condition in conditions.items()
        )
        return df.select("courier_id", F.col(time_col).alias("event_time"), *flags)

    events = materialize(located_events.dropna(subset=["courier_id", "ts"]))
    count_cols = [*step_conditions, *report_conditions]
    activity = union_by_name(
        [
            select_flags(steps, "event_time", step_conditions),
            select_flags(_first_delivery_reports(events), "ts", report_conditions),
            select_flags(events, "ts", {}),
        ]
    )
    counts = activity.groupBy("courier_id", "event_time").agg(
        *(total(c).alias(c) for c in count_cols)
    )
    lagged = with_recent_previous(
        counts,
        tracks.COURIER_KEYS,
        F.unix_seconds("event_time"),
        ["event_time"],
        tracks.SHIFT_GAP_S,
    )
    periods = tracks.as_periods(lagged, **{name: F.col(name) for name in count_cols})
    return merge_adjacent_periods(periods, tracks.COURIER_KEYS, count_cols)


def _first_delivery_reports(located_events: DataFrame) -> DataFrame:
    """Return each order's first delivery report, with its first ``pickup`` as a struct."""

    def first_event(status: str) -> Column:
        event = F.struct("ts", "courier_id", "lat", "lon")
        return F.min(F.when(F.col("status") == status, event))

    return (
        located_events.groupBy("order_id")
        .agg(
            first_event("delivered").alias("report"),
            first_event("picked_up").alias("pickup"),
        )
        .dropna(subset="report")
        .select("report.*", "pickup")
    )


def score_shifts(shifts: DataFrame) -> DataFrame:
    """Add each shift's anomaly ``score``, top signal (``main_sign``) and ``is_unusual`` flag.

    Anomalous behaviour may be spread over shifts too short to reach the threshold individually.
    A shift with any signal above baseline is therefore also flagged if ``courier_score``, computed
    over all of that courier's shifts, reaches it.
    """
    shifts = materialize(shifts)
    count_cols = dict.fromkeys([*SIGNALS, *SIGNALS.values()])
    couriers = shifts.groupBy("courier_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    # Average the per-courier rates so that one high-volume account cannot dominate the baseline.
    rates = couriers.agg(
        *(F.avg(F.try_divide(*cols)) for cols in SIGNALS.items())
    ).first()
    signal_scores = F.array(
        *(
            _chernoff_score(
                F.col(signal), F.col(trials), min(max(rate or 0, MIN_RATE), MAX_RATE)
            )
            for (signal, trials), rate in zip(SIGNALS.items(), rates)
        )
    )
    score = F.aggregate(signal_scores, F.lit(0.0), lambda acc, x: acc + x)
    top_position = F.array_position(signal_scores, F.array_max(signal_scores)).cast(
        "int"
    )
    exceeds_baseline = F.col("score") > 0
    max_score = F.greatest("score", "courier_score")
    courier_scores = couriers.select("courier_id", score.alias("courier_score"))
    return (
        lookup_join(shifts.withColumn("score", score), courier_scores, "courier_id")
        .withColumn(
            "main_sign",
            F.when(exceeds_baseline, F.lit(list(SIGNALS))[top_position - 1]),
        )
        .withColumn("is_unusual", exceeds_baseline & (max_score >= ANOMALY_THRESHOLD))
    )


def _chernoff_score(hits: Column, trials: Column, rate: float) -> Column:
    """Return the negative log of the Chernoff bound on the binomial tail P(X >= hits)."""
    misses = trials - hits
    hit_term = hits * F.log(hits / (trials * rate))
    miss_term = F.when(
        misses > 0, misses * F.log(misses / (trials * (1 - rate)))
    ).otherwise(0)
    return F.when(hits > trials * rate, hit_term + miss_term).otherwise(0.0)
