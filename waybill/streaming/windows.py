"""Streaming counts over event-time windows, with state bounded by the watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.geo import cell_index
from waybill.operators.skew import thin_copies
from waybill.sinks.tables import Table
from waybill.streaming import events, runs
from waybill.streaming.runs import StreamRun

COUNT_WINDOW_S = 900
ACTIVITY_WINDOW_S, ACTIVITY_SLIDE_S = 1800, 600
GRID_CELLS_PER_DEGREE = 10


def status_counts_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["window_start", "status"])


def count_statuses(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Count timely messages per status in 15-minute tumbling windows, including open windows."""
    counts = (
        events.deduplicate_timely_messages(
            events.parse_status_events(messages), "ts", run
        )
        .groupBy(F.window("ts", f"{COUNT_WINDOW_S} seconds"), "status")
        .agg(F.count("*").alias("messages"))
        .select(F.col("window.start").alias("window_start"), "status", "messages")
    )
    runs.upsert_stream(counts, target, run)


def active_couriers_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["window_start", "area_y", "area_x"])


def count_active_couriers(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Compute exact ping and distinct courier counts per grid cell in 30-minute sliding windows.

    Structured Streaming does not support distinct counts, and a set of couriers per cell would be
    unbounded. Instead, each ping emits one marker row for its message and one for its courier at
    the start of each window it falls in. After deduplication, both metrics are plain counts.
    """
    bucket_start_s = (
        F.floor(F.unix_seconds("event_time") / ACTIVITY_SLIDE_S) * ACTIVITY_SLIDE_S
    )

    def build_marker(epoch_s: Column, message_id: Column, courier_id: Column) -> Column:
        marker_time = F.timestamp_seconds(epoch_s).alias("mark_time")
        return F.struct(
            marker_time, message_id.alias("message_id"), courier_id.alias("courier_id")
        )

    markers = [build_marker(bucket_start_s, F.col("message_id"), F.lit(None))] + [
        build_marker(bucket_start_s - offset_s, F.lit(None), F.col("courier_id"))
        for offset_s in range(0, ACTIVITY_WINDOW_S, ACTIVITY_SLIDE_S)
    ]
    window = F.window(
        "mark_time", f"{ACTIVITY_WINDOW_S} seconds", f"{ACTIVITY_SLIDE_S} seconds"
    )
    counts = (
        events.pings(messages)
        .filter(events.is_timely("event_time"))
        .select(
            cell_index(F.col("lat"), GRID_CELLS_PER_DEGREE).alias("area_y"),
            cell_index(F.col("lon"), GRID_CELLS_PER_DEGREE).alias("area_x"),
            F.inline(F.array(*markers)),
        )
        .transform(thin_copies)
        .withWatermark(
            "mark_time",
            f"{events.get_watermark_delay_s(run) + ACTIVITY_WINDOW_S} seconds",
        )
        .dropDuplicates()
        .withColumn("window", window)
        .filter(
            F.col("message_id").isNotNull()
            | (F.col("mark_time") == F.col("window.start"))
        )
        .groupBy("window", "area_y", "area_x")
        .agg(
            F.count("message_id").alias("pings"),
            F.count("courier_id").alias("couriers"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select("window_start", "area_y", "area_x", "pings", "couriers")
    )
    runs.upsert_stream(counts, target, run)
