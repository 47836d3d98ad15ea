"""Alerts for orders that are picked up and not closed in time."""

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from waybill.operators.skew import thin_copies
from waybill.schemas import CLOSING_STATUSES
from waybill.sinks.tables import Table
from waybill.streaming import events, runs
from waybill.streaming.keyed import apply_stateful_update
from waybill.streaming.runs import StreamRun

OVERDUE_THRESHOLD_S = 1800

_PICKUP, _CLOSING = "pickup", "closing"
_ALERT_COLUMNS = ["order_id", "courier_id", "pickup_s", "is_overdue"]
_OUTPUT_SCHEMA = "order_id long, courier_id string, pickup_s long, is_overdue boolean"
_STATE_SCHEMA = "courier_id string, pickup_s long, is_overdue boolean, closings array<long>, last_s long"


def alerts_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["order_id"], schema=_OUTPUT_SCHEMA)


def raise_alerts(
    messages: DataFrame, target: Table, run: StreamRun, memory_s: int = 90 * 86_400
) -> None:
    """Upsert an alert for each order not delivered or cancelled within 30 minutes of pickup.

    Deadlines are checked against the maximum event time across all orders, and an event-time
    timeout handles orders with no further events. A late message may update or retract an alert.
    An order's state expires ``memory_s`` seconds after its last event. This TTL must not change
    for the lifetime of a checkpoint.
    """
    status = F.col("status")
    step = F.when(status == "picked_up", _PICKUP).when(
        status.isin(*CLOSING_STATUSES), _CLOSING
    )
    order_events = (
        events.parse_status_events(messages)
        .where(events.is_timely("ts") & F.col("order_id").isNotNull())
        .select(
            "order_id",
            "ts",
            step.alias("step"),
            F.when(status == "picked_up", F.col("courier_id")).alias("courier_id"),
        )
    )
    watermarked = thin_copies(order_events).withWatermark("ts", f"{memory_s} seconds")
    # PySpark converts each column to pandas once per order, and timestamps are the most expensive.
    # Pass Spark's internal epoch microseconds instead, copying the metadata to keep the watermark.
    micros = F.unix_micros("ts").alias(
        "micros", metadata=watermarked.schema["ts"].metadata
    )
    by_order = watermarked.select("order_id", micros, "step", "courier_id").groupBy(
        "order_id"
    )
    updates = apply_stateful_update(
        by_order, partial(_update, memory_s=memory_s), _OUTPUT_SCHEMA, _STATE_SCHEMA
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(
        partial(runs.add_once, target)
    )
    run.execute(writer, has_timers=True)


def read_alerts(table: Table) -> DataFrame:
    return (
        table.read()
        .where("is_overdue")
        .select(
            "order_id",
            "courier_id",
            F.timestamp_seconds("pickup_s").alias("picked_up_at"),
            F.timestamp_seconds(F.col("pickup_s") + OVERDUE_THRESHOLD_S).alias(
                "deadline"
            ),
        )
    )


def _update(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState, memory_s: int
) -> Iterator[pd.DataFrame]:
    """Update an order's state on new events or a timeout, and emit its alert if it changed."""
    previous_state = state.get if state.exists else (None, None, False, [], 0)
    courier_id, pickup_s, was_overdue, closing_times, last_event_s = previous_state
    for frame in filter(len, frames):
        _, micros, steps, courier_ids = frame.to_numpy(object).T
        seconds = micros // 1_000_000
        is_pickup = steps == _PICKUP
        pickups = list(zip(seconds[is_pickup], courier_ids[is_pickup]))
        if pickup_s is not None:
            pickups.append((pickup_s, courier_id))
        if pickups:
            pickup_s, courier_id = min(
                pickups, key=lambda p: (p[0], p[1] is None, p[1])
            )
        closing_times = _compact_closing_times(
            closing_times + seconds[steps == _CLOSING].tolist()
        )
        last_event_s = max(last_event_s, seconds.max())

    # The watermark lags the maximum event time by the state TTL, so timeouts need the same offset.
    watermark_s = state.getCurrentWatermarkMs() // 1000
    timeout_s = last_event_s
    is_overdue = False
    if pickup_s is not None and not any(
        0 <= s - pickup_s <= OVERDUE_THRESHOLD_S for s in closing_times
    ):
        deadline_watermark_s = pickup_s + OVERDUE_THRESHOLD_S - memory_s
        is_overdue = deadline_watermark_s < watermark_s
        timeout_s = last_event_s if is_overdue else deadline_watermark_s
    if last_event_s < watermark_s:
        state.remove()
    else:
        state.update((courier_id, pickup_s, is_overdue, closing_times, last_event_s))
        state.setTimeoutTimestamp(max(1000 * timeout_s, 1))
    alert = courier_id, pickup_s, is_overdue
    if (is_overdue or was_overdue) and alert != tuple(previous_state[:3]):
        yield pd.DataFrame([(*key, *alert)], columns=_ALERT_COLUMNS)


def _compact_closing_times(closing_times: list[int]) -> list[int]:
    """Keep the first and last time per 30-minute bucket, which is enough to check any deadline."""
    ascending = sorted(closing_times)
    first, last = (
        {s // OVERDUE_THRESHOLD_S: s for s in times}
        for times in (reversed(ascending), ascending)
    )
    return sorted({*first.values(), *last.values()})
