"""Estimate order handover times from GPS tracks.

A courier slows down and waits at the door, so the handover is near the end of the first pause that
begins after the pickup. The offset from that pause and the maximum plausible trip duration are
estimated from reported deliveries.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics import tracks
from waybill.functions.times import seconds_between
from waybill.models.delivery_time import ErrorMetrics
from waybill.models.linear import is_test_order
from waybill.operators.rows import union_by_name
from waybill.operators.timelines import (
    BLOCK,
    merge_adjacent_periods,
    time_block,
    with_running,
)
from waybill.session import materialize

log = logging.getLogger(__name__)

# A step between two GPS fixes at or below this speed counts as part of a pause.
MAX_PAUSE_SPEED_MPS = 2
# A pause ending beyond this quantile of reported durations is assumed to belong to another trip.
CREDIBLE_SHARE = 0.98


def infer_missing_deliveries(
    milestones: DataFrame, orders: DataFrame, steps: DataFrame
) -> tuple[DataFrame, ErrorMetrics]:
    """Return ``estimated_at`` for unreported deliveries and test orders, plus the test errors.

    Falls back to the median trip duration if there is no plausible pause. The metrics are median
    absolute errors.
    """
    is_reported = F.col("delivery_s").isNotNull()
    is_open = F.coalesce("delivered_at", "cancelled_at").isNull()
    is_missing = is_open & (F.col("status") == "delivered")
    subset = F.when(is_missing, "missing").when(is_reported & is_test_order(), "test")
    trips = (
        milestones.dropna(subset="courier_id")
        .join(orders.select("order_id", "status"), "order_id")
        .withColumn("subset", subset.when(is_reported, "train"))
        .dropna(subset="subset")
        .select("order_id", "subset", "courier_id", "picked_up_at", "delivered_at")
    )
    trip_pauses = materialize(_with_first_pause(trips, steps))

    actual_s = seconds_between("picked_up_at", "delivered_at")
    pause_s = F.col("pause_s")
    quantiles = (actual_s, 0.5), (actual_s, CREDIBLE_SHARE), (actual_s - pause_s, 0.5)
    stats = trip_pauses.filter("subset = 'train'").agg(
        *(F.percentile_approx(*q) for q in quantiles)
    )
    median_s, max_trip_s, offset_s = (value or 0 for value in stats.first())
    pause_estimate_s = F.greatest(pause_s + offset_s, F.lit(0))
    estimate_s = F.when(pause_s <= max_trip_s, pause_estimate_s).otherwise(median_s)

    error_aggs = (
        F.percentile_approx(F.abs(actual_s - pred), 0.5)
        for pred in (estimate_s, median_s)
    )
    errors = ErrorMetrics(
        *trip_pauses.filter("subset = 'test'").agg(F.count("*"), *error_aggs).first()
    )
    log.info(
        "Over %d test deliveries the estimate is off by %s s, and the median by %s s",
        *errors
    )
    estimated_at = F.timestamp_seconds(F.unix_seconds("picked_up_at") + estimate_s)
    estimates = trip_pauses.filter("subset != 'train'").withColumn(
        "estimated_at", estimated_at
    )
    return estimates.drop("pause_s"), errors


def _with_first_pause(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``pause_s``, the seconds from pickup to the end of the first pause starting after it."""
    slow_steps = steps.filter(
        F.col("plausible") & (F.col("step_m") <= MAX_PAUSE_SPEED_MPS * F.col("step_s"))
    )
    pauses = merge_adjacent_periods(
        tracks.as_periods(slow_steps), tracks.COURIER_KEYS, sums=[]
    )
    epoch_s = F.unix_seconds(F.coalesce("started_at", "picked_up_at"))
    timeline = union_by_name([trips, pauses]).withColumns(
        {"second": epoch_s, BLOCK: time_block(epoch_s)}
    )
    with_next_pause = with_running(
        materialize(timeline),
        tracks.COURIER_KEYS,
        ["second", "order_id"],
        minima_ahead={"pause_ends_at": F.col("ended_at")},
    )
    pause_s = seconds_between("picked_up_at", "pause_ends_at").alias("pause_s")
    return with_next_pause.dropna(subset="order_id").select(*trips.columns, pause_s)
