"""Order status transitions and delivery time metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.text import event_rank
from waybill.functions.times import seconds_between
from waybill.operators.rows import with_exchange_reuse
from waybill.operators.timelines import BLOCK, time_block, with_previous

PERCENTILES = (50, 90, 99)
SAMPLE_INTERVAL_S = 900
SAMPLES_PER_BLOCK = 1024


def order_milestones(events: DataFrame) -> DataFrame:
    """Aggregate normalised events into each order's milestone times, courier and latest status."""
    status = F.col("status")
    pickup = F.when(
        status == "picked_up", F.struct("ts", F.isnull("courier_id"), "courier_id")
    )
    duration_s = seconds_between("picked_up_at", "delivered_at")
    return (
        events.dropna(subset="ts")
        .groupBy("order_id")
        .agg(
            F.min(pickup)["courier_id"].alias("courier_id"),
            *(
                F.min(F.when(status == name, F.col("ts"))).alias(f"{name}_at")
                for name in schemas.EVENT_STATUSES
            ),
            F.max_by(status, F.struct("ts", event_rank(status))).alias("last_status"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("delivery_s", F.when(duration_s >= 0, duration_s))
    )


def aggregate_status_transitions(events: DataFrame) -> DataFrame:
    """Aggregate transition counts and durations; ``from_status`` is null for a first event."""
    # Large inputs come from a join on order_id. If Spark reused that partitioning, everything below
    # would run in the join's stage, each task holding whole orders and all sorts and hash tables.
    deduplicated = with_exchange_reuse(
        events.dropna(subset="ts").select("order_id", "status", "ts")
    ).distinct()
    gap_s = seconds_between("previous.ts", "ts")
    transitions = with_previous(
        deduplicated,
        ["order_id"],
        F.unix_seconds("ts"),
        ["status", "ts"],
        ties=[event_rank("status")],
    )
    return transitions.groupBy(
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(gap_s).alias("mean_gap_s"),
        F.max(gap_s).alias("max_gap_s"),
    )


def compute_delivery_time_percentiles(milestones: DataFrame) -> DataFrame:
    """Compute exact delivery time percentiles by pickup hour.

    Uses a histogram with one-second bins, so no task has to hold all of an hour's deliveries.
    """
    duration_s = F.col("delivery_s")
    count = F.col("count")
    histogram = (
        milestones.dropna(subset="delivery_s")
        .groupBy(F.hour("picked_up_at").alias("pickup_hour"), duration_s)
        .count()
    )
    hour_window = Window.partitionBy("pickup_hour")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(count).over(hour_window.orderBy(duration_s)),
            "all": F.sum(count).over(hour_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("so_far") >= percent * F.col("all")
        return F.min(F.when(reaches_percentile, duration_s)).alias(f"p{percent}_s")

    return cumulative.groupBy("pickup_hour").agg(
        F.sum(count).alias("deliveries"),
        (F.sum(duration_s.cast("double") * count) / F.sum(count)).alias("mean_s"),
        *map(percentile, PERCENTILES),
    )


def count_active_deliveries(milestones: DataFrame) -> DataFrame:
    """Count active deliveries and couriers, sampled on every quarter hour.

    Both counts are running sums of deltas. A courier is active while carrying at least one order.
    Every window is partitioned by time block to bound its size.
    """
    sample_no, delta = F.col("mark"), F.col("change")
    load = F.sum(delta).over(Window.partitionBy("courier_id", BLOCK).orderBy(sample_no))
    active_delta = (load > 0).cast("int") - (load - delta > 0).cast("int")
    block_window = Window.partitionBy(BLOCK).orderBy(sample_no)
    return (
        _compute_load_changes(milestones)
        .withColumn(
            "turns_busy",
            F.when(F.col("courier_id").isNull(), 0).otherwise(active_delta),
        )
        .groupBy(BLOCK, sample_no)
        .agg(F.sum(delta).alias("change"), F.sum("turns_busy").alias("turns_busy"))
        .select(
            F.sequence(sample_no, F.lead(sample_no).over(block_window) - 1).alias(
                "marks"
            ),
            F.sum(delta).over(block_window).alias("deliveries"),
            F.sum("turns_busy").over(block_window).alias("couriers"),
        )
        .filter(F.col("deliveries") > 0)
        .withColumn("mark", F.explode("marks"))
        .select(
            F.timestamp_seconds(sample_no * SAMPLE_INTERVAL_S).alias("mark_time"),
            "deliveries",
            "couriers",
        )
    )


def _compute_load_changes(milestones: DataFrame) -> DataFrame:
    """Return the net ``change`` in each courier's order count per affected sample (``mark``).

    An order emits +1 and -1 in every time block it overlaps, so blocks are independent. An order
    that spans years because of a bad timestamp costs two rows per block, not one per sample.
    """
    first, stop = F.col("first"), F.col("stop")
    intervals = milestones.select(
        "courier_id",
        F.ceil(F.unix_seconds("picked_up_at") / SAMPLE_INTERVAL_S).alias("first"),
        F.ceil(
            F.unix_seconds(F.least("delivered_at", "cancelled_at")) / SAMPLE_INTERVAL_S
        ).alias("stop"),
    ).filter(first < stop)
    blocks = F.sequence(
        time_block(first, SAMPLES_PER_BLOCK), time_block(stop - 1, SAMPLES_PER_BLOCK)
    )
    block_start = F.col(BLOCK) * SAMPLES_PER_BLOCK
    clipped_start = F.greatest(first, block_start)
    clipped_stop = F.least(stop, block_start + SAMPLES_PER_BLOCK)
    deltas = F.create_map(clipped_start, F.lit(1), clipped_stop, F.lit(-1))
    return (
        intervals.withColumn(BLOCK, F.explode(blocks))
        .select("courier_id", BLOCK, F.explode(deltas).alias("mark", "change"))
        .groupBy("courier_id", BLOCK, "mark")
        .agg(F.sum("change").alias("change"))
    )
