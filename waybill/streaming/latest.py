"""Streaming tables with the latest state of each order and courier.

Both use max aggregations, which Spark partially aggregates before the shuffle, so a hot key costs
one row per task. The result is independent of redeliveries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import event_rank
from waybill.sinks.tables import Table
from waybill.streaming import events
from waybill.streaming.runs import StreamRun, upsert_stream


def order_state_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["order_id"])


def track_order_state(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Upsert each order's latest status and the timestamp of its first event."""
    sort_key = F.struct(
        "ts", event_rank("status"), "message_id", "status", "courier_id"
    )
    order_state = (
        events.parse_status_events(messages)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("latest"), F.min("ts").alias("first_ts"))
        .select(
            "order_id", "latest.status", "latest.ts", "latest.courier_id", "first_ts"
        )
    )
    upsert_stream(order_state, target, run)


def courier_positions_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["courier_id"])


def track_courier_positions(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Upsert each courier's latest valid position and most recent publish time."""
    sort_key = F.struct("event_time", "message_id", "lat", "lon")
    positions = (
        events.pings(messages)
        .groupBy("courier_id")
        .agg(F.max(sort_key).alias("latest"), F.max("publish_time").alias("last_heard"))
        .select(
            "courier_id", "latest.event_time", "latest.lat", "latest.lon", "last_heard"
        )
    )
    upsert_stream(positions, target, run)
