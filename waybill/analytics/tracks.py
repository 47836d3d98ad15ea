"""Courier tracks: GPS fixes, steps between consecutive fixes, shifts and stops.

A courier has at most one fix per second, so a day's track fits in one task even for a shared login.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import geo
from waybill.functions.times import seconds_between
from waybill.operators import timelines
from waybill.operators.timelines import BLOCK
from waybill.plans.cleaning import usable_pings

COURIER_KEYS = ["courier_id"]
FIX_COLUMNS = ["event_time", "lat", "lon"]

# Maximum duration and speed of a plausible step.
MAX_STEP_S = 600
MAX_SPEED_MPS = 40
# An inactivity gap longer than this starts a new shift.
SHIFT_GAP_S = 1800
# A stop is a run of steps, each within this distance, that lasts at least MIN_STOP_S.
STATIONARY_THRESHOLD_M = 50
MIN_STOP_S = 300


def extract_courier_fixes(raw_pings: DataFrame) -> DataFrame:
    """Deduplicate usable pings to one fix per courier and second, keeping the lowest (lat, lon)."""
    return (
        usable_pings(raw_pings)
        # Group by time first: the sort-based aggregate compares timestamps faster than strings.
        .groupBy("event_time", "courier_id")
        .agg(F.min(F.struct("lat", "lon")).alias("position"))
        .select("courier_id", "event_time", "position.*")
    )


def courier_tracks(fixes: DataFrame) -> DataFrame:
    """Add the time and distance since the courier's previous fix, with unbounded lookback."""
    fixes_with_previous = timelines.with_previous(
        fixes, COURIER_KEYS, F.unix_seconds("event_time"), FIX_COLUMNS
    )
    return _with_step_metrics(fixes_with_previous).drop("previous", BLOCK)


def build_shift_steps(fixes: DataFrame) -> DataFrame:
    """Add the ``previous`` fix and the step duration and distance, all null at a shift's start.

    Limiting the lookback to the shift gap needs only one shuffle and is sufficient for reports.
    """
    epoch_s = F.unix_seconds("event_time")
    return _with_step_metrics(
        timelines.with_recent_previous(
            fixes, COURIER_KEYS, epoch_s, FIX_COLUMNS, SHIFT_GAP_S
        )
    )


def _with_step_metrics(fixes_with_previous: DataFrame) -> DataFrame:
    previous = F.col("previous")
    steps = fixes_with_previous.withColumns(
        {
            "step_s": seconds_between(previous["event_time"], "event_time"),
            "step_m": geo.distance_m(
                previous["lat"], previous["lon"], F.col("lat"), F.col("lon")
            ),
        }
    )
    is_plausible = (F.col("step_s") <= MAX_STEP_S) & ~is_jump()
    return steps.withColumn("plausible", F.coalesce(is_plausible, F.lit(False)))


def is_jump() -> Column:
    """Return whether a step's implied speed exceeds ``MAX_SPEED_MPS``."""
    return F.col("step_m") > MAX_SPEED_MPS * F.col("step_s")


def plausible_or_zero(column_name: str) -> Column:
    """Return a step's ``step_m`` or ``step_s``, or 0 if the step is not plausible."""
    return F.when(F.col("plausible"), F.col(column_name)).otherwise(0)


def as_periods(steps: DataFrame, /, **measures: Column) -> DataFrame:
    """Convert steps to time periods with the schema that ``merge_adjacent_periods`` expects."""
    return steps.select(
        "courier_id",
        BLOCK,
        F.coalesce("previous.event_time", "event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def courier_shifts(steps: DataFrame) -> DataFrame:
    """Sessionise steps into shifts, with distance, longest signal gap and GPS jump count."""
    periods = as_periods(
        steps,
        fixes=F.lit(1),
        distance_m=plausible_or_zero("step_m"),
        longest_gap_s=F.coalesce("step_s", F.lit(0)),
        jumps=F.when(is_jump(), 1).otherwise(0),
    )
    sum_columns = ["fixes", "distance_m", "jumps"]
    shifts = timelines.merge_adjacent_periods(
        periods, COURIER_KEYS, sum_columns, maxima=["longest_gap_s"]
    )
    return shifts.select(*periods.drop(BLOCK).columns)


def with_shift_start(steps: DataFrame) -> DataFrame:
    """Add ``shift_started_at`` to each step."""
    shift_start = {
        "shift_started_at": F.when(F.isnull("previous"), F.col("event_time"))
    }
    return timelines.with_running(
        steps, COURIER_KEYS, ["event_time"], maxima=shift_start
    )


def courier_stops(steps: DataFrame) -> DataFrame:
    """Detect courier stops and return the centroid and duration of each."""
    stationary = steps.filter(
        (F.col("step_s") <= MAX_STEP_S) & (F.col("step_m") <= STATIONARY_THRESHOLD_M)
    )
    # Summing each step's end position omits the stop's first fix, so track it separately.
    origin = F.struct(-F.unix_seconds("event_time"), "previous.lat", "previous.lon")
    periods = as_periods(
        stationary, steps=F.lit(1), lat=F.col("lat"), lon=F.col("lon"), origin=origin
    )
    fix_count = F.col("steps") + 1
    return (
        timelines.merge_adjacent_periods(
            periods, COURIER_KEYS, ["steps", "lat", "lon"], maxima=["origin"]
        )
        .select(
            "courier_id",
            "started_at",
            "ended_at",
            seconds_between("started_at", "ended_at").alias("duration_s"),
            fix_count.alias("fixes"),
            ((F.col("lat") + F.col("origin.lat")) / fix_count).alias("lat"),
            ((F.col("lon") + F.col("origin.lon")) / fix_count).alias("lon"),
        )
        .filter(F.col("duration_s") >= MIN_STOP_S)
    )


def resample_tracks(steps: DataFrame) -> DataFrame:
    """Resample positions to whole minutes, interpolating along plausible steps only."""
    fix_s = F.unix_seconds("event_time")
    minute_s = F.col("minute") * 60
    covered_s = F.when(F.col("plausible"), F.col("step_s")).otherwise(1)
    first_minute = F.floor((fix_s - covered_s) / 60) + 1
    last_minute = F.floor(fix_s / 60)
    fraction = (minute_s - F.unix_seconds("previous.event_time")) / F.col("step_s")

    def interpolate(axis: str) -> Column:
        start, end = F.col("previous")[axis], F.col(axis)
        return F.when(minute_s == fix_s, end).otherwise(
            start + (end - start) * fraction
        )

    minutes = F.when(first_minute <= last_minute, F.sequence(first_minute, last_minute))
    return steps.withColumn("minute", F.explode(minutes)).select(
        "courier_id",
        F.timestamp_seconds(minute_s).alias("minute_time"),
        interpolate("lat").alias("lat"),
        interpolate("lon").alias("lon"),
        (minute_s != fix_s).alias("interpolated"),
    )
