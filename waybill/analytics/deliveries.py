"""Delivery analytics that join status events to GPS tracks: routes, flows and nearby couriers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.analytics.tracks import COURIER_KEYS, FIX_COLUMNS, plausible_or_zero
from waybill.functions import geo
from waybill.functions.numbers import total
from waybill.functions.text import event_rank
from waybill.functions.times import seconds_between
from waybill.operators.asof import asof_join
from waybill.operators.proximity import SearchBounds, nearest_join
from waybill.operators.rows import union_by_name
from waybill.operators.timelines import (
    BLOCK,
    time_block,
    with_recent_previous,
    with_running,
)

# Maximum age at which a GPS fix still counts as the courier's position.
MAX_FIX_AGE_S = 300
FLOW_CELLS_PER_DEGREE = 100
DISPATCH_RANGE = SearchBounds(radius_m=2000, before_s=MAX_FIX_AGE_S)


def with_latest_status(pings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per clean ping, with the courier's latest event at or before the ping."""
    precedence = F.struct("order_id", event_rank("status"), "status")
    deduplicated_events = (
        events.dropna(subset=["courier_id", "ts"])
        .groupBy("courier_id", "ts")
        .agg(F.max(precedence).alias("event"))
        .select("courier_id", "event.order_id", "event.status", "ts")
    )
    return asof_join(pings, deduplicated_events, "courier_id", "event_time", "ts")


def locate_status_events(events: DataFrame, fixes: DataFrame) -> DataFrame:
    """Left join each distinct event to the courier's nearest fix within ``MAX_FIX_AGE_S``."""
    event_s = F.unix_seconds("ts")
    block_s = 2 * MAX_FIX_AGE_S
    # An event's search window spans exactly two time blocks, which bounds its join candidates.
    blocks = (
        time_block(event_s + offset, block_s)
        for offset in (-MAX_FIX_AGE_S, MAX_FIX_AGE_S)
    )
    probes = events.distinct().withColumn(BLOCK, F.explode(F.array(*blocks)))
    candidates = fixes.toDF("sender", "fix_time", "lat", "lon")
    gap_s = F.abs(seconds_between("fix_time", "ts"))
    join_conditions = [
        F.col("courier_id") == F.col("sender"),
        F.col(BLOCK) == time_block(F.unix_seconds("fix_time"), block_s),
        gap_s <= MAX_FIX_AGE_S,
    ]
    # Break ties in favour of the earlier fix.
    sort_key = 2 * gap_s + (F.col("fix_time") > F.col("ts")).cast("int")
    return (
        probes.join(candidates, join_conditions, "left")
        .groupBy(*events.columns)
        .agg(
            *(
                F.min_by(name, sort_key).alias(name)
                for name in ("fix_time", "lat", "lon")
            )
        )
    )


def _cumulative_distances_at(steps: DataFrame, lookup_times: DataFrame) -> DataFrame:
    """Return a courier's cumulative fix count and distance before each distinct lookup time.

    Each row also includes the last fix before that time and the next fix at or after it.
    """
    # Decimal sums are exact, so subtracting running totals carries no error from earlier rides.
    metres = plausible_or_zero("step_m").cast("decimal(18,12)").alias("metres")
    fix = F.col("fix")
    fix_rows = steps.select(
        "courier_id",
        BLOCK,
        F.unix_seconds("event_time").alias("second"),
        F.lit(True).alias("is_fix"),
        F.struct(*FIX_COLUMNS, metres).alias("fix"),
    )
    probes = lookup_times.withColumns(
        {BLOCK: time_block(F.col("second")), "is_fix": F.lit(False)}
    )
    running_totals = with_running(
        union_by_name([fix_rows, probes]),
        COURIER_KEYS,
        ["second", "is_fix"],
        sums={"fixes": F.col("is_fix").cast("int"), "metres": fix["metres"]},
        maxima={"last_fix": fix},
        minima_ahead={"next_fix": fix},
    )
    totals_struct = F.struct("fixes", "metres", "last_fix", "next_fix").alias("reading")
    return running_totals.filter(~F.col("is_fix")).select(
        "courier_id", "second", totals_struct
    )


def delivery_routes(milestones: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute each delivery's endpoints, path length and direct distance from the courier's track.

    Routes are computed by subtracting running totals at pickup from those at delivery, so
    overlapping orders and long routes never duplicate fix rows.
    """
    delivery_columns = ["order_id", "courier_id", "picked_up_at", "delivery_s"]
    bounds = F.array(F.unix_seconds("picked_up_at"), F.unix_seconds("delivered_at") + 1)
    endpoints = milestones.dropna(subset=["courier_id", "delivery_s"]).select(
        *delivery_columns, F.explode(bounds).alias("second")
    )
    totals = _cumulative_distances_at(
        steps, endpoints.select("courier_id", "second").distinct()
    )
    before, after = F.col("before"), F.col("after")
    fix_count = after["fixes"] - before["fixes"]
    start = F.when(fix_count > 0, before["next_fix"])
    end = F.when(fix_count > 0, after["last_fix"])
    path_m = (after["metres"] - before["metres"] - start["metres"]).cast("double")
    return (
        endpoints.join(totals, ["courier_id", "second"])
        .groupBy(*delivery_columns)
        .agg(
            F.min_by("reading", "second").alias("before"),
            F.max_by("reading", "second").alias("after"),
        )
        .select(
            *delivery_columns,
            fix_count.alias("fixes"),
            F.coalesce(path_m, F.lit(0.0)).alias("path_m"),
            geo.point_distance_m(start, end).alias("direct_m"),
            start["lat"].alias("start_lat"),
            start["lon"].alias("start_lon"),
            end["lat"].alias("end_lat"),
            end["lon"].alias("end_lon"),
        )
    )


def aggregate_delivery_flows(routes: DataFrame) -> DataFrame:
    """Build the origin-destination matrix between map cells, with mean delivery time per flow."""
    cells = {
        "from_y": "start_lat",
        "from_x": "start_lon",
        "to_y": "end_lat",
        "to_x": "end_lon",
    }

    def cell_index_column(name: str) -> Column:
        return geo.cell_index(F.col(cells[name]), FLOW_CELLS_PER_DEGREE).alias(name)

    return (
        routes.filter(F.col("fixes") >= 2)
        .groupBy(*map(cell_index_column, cells))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("courier_id").alias("couriers"),
            F.avg("delivery_s").alias("mean_delivery_s"),
        )
    )


def courier_scorecard(
    milestones: DataFrame, orders: DataFrame, steps: DataFrame
) -> DataFrame:
    """Aggregate pickups, delivered value, distance and tracked time per courier and day."""
    delivered_value = F.when(
        F.col("delivery_s").isNotNull(), F.col("total_order_value")
    )
    pickups = (
        milestones.dropna(subset="courier_id")
        .join(orders.select("order_id", "total_order_value"), "order_id")
        .withColumn("work_date", F.to_date("picked_up_at"))
    )
    return (
        union_by_name([pickups, steps.withColumn("work_date", F.to_date("event_time"))])
        .groupBy("courier_id", "work_date")
        .agg(
            F.count("order_id").alias("pickups"),
            F.count("delivery_s").alias("deliveries"),
            F.avg("delivery_s").alias("mean_delivery_s"),
            total(delivered_value).alias("delivered_value"),
            F.sum(plausible_or_zero("step_m")).alias("distance_m"),
            F.sum(plausible_or_zero("step_s")).alias("tracked_s"),
        )
    )


def find_nearest_couriers(routes: DataFrame, fixes: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest other couriers to each pickup, using their latest fix at that time."""
    departures = routes.filter(F.col("fixes") > 0).select(
        "order_id",
        "courier_id",
        F.col("picked_up_at").alias("event_time"),
        F.col("start_lat").alias("lat"),
        F.col("start_lon").alias("lon"),
    )
    # In descending time order, "previous" is the later fix that supersedes this one.
    positions = with_recent_previous(
        fixes,
        COURIER_KEYS,
        -F.unix_seconds("event_time"),
        ["event_time"],
        MAX_FIX_AGE_S,
    ).select(
        "courier_id", *FIX_COLUMNS, F.col("previous.event_time").alias("superseded_at")
    )
    superseded_at = F.col("point.superseded_at")
    is_latest = superseded_at.isNull() | (superseded_at > F.col("probe.event_time"))
    is_eligible = is_latest & (F.col("point.courier_id") != F.col("probe.courier_id"))
    nearest = nearest_join(
        departures,
        positions,
        DISPATCH_RANGE,
        "order_id",
        k,
        is_eligible,
        ties=["point.courier_id"],
    )
    fix_time = F.col("point.event_time").alias("fix_time")
    return nearest.select(
        "order_id", "nearness", "point.courier_id", fix_time, "distance_m"
    )
