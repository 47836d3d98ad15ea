"""Sessionize GPS pings to track when each courier's device is online."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from waybill.sinks.tables import Table
from waybill.streaming import events
from waybill.streaming.keyed import apply_stateful_update
from waybill.streaming.runs import StreamRun, upsert_stream

SESSION_GAP_S = 600

_SESSION_COLUMNS = ["first_s", "last_s", "pings"]
_OUTPUT_SCHEMA = "courier_id string, first_s long, last_s long, pings long"
_STATE_SCHEMA = "first_s array<long>, last_s array<long>, pings array<long>"


def sessions_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=["courier_id", "first_s"], schema=_OUTPUT_SCHEMA)


def track_sessions(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Sessionize timely pings with a 10-minute inactivity gap. A late ping may merge two sessions.

    ``session_window`` would not emit a session until the watermark passes it, which never happens
    if the topic goes idle. Instead, each batch upserts the sessions it changes, and the state
    store retains only those that a late ping could still affect.
    """
    pings = events.pings(messages).drop("lat", "lon")
    event_s = F.unix_seconds("event_time")
    partial_sessions = events.deduplicate_timely_messages(
        pings, "event_time", run
    ).select(
        "courier_id",
        F.floor(event_s / SESSION_GAP_S).alias("slot"),
        "event_time",
        event_s.alias("first_s"),
        event_s.alias("last_s"),
        F.lit(1).cast("long").alias("pings"),
    )
    by_courier = partial_sessions.mapInArrow(
        _preaggregate_time_buckets, partial_sessions.schema
    ).groupBy("courier_id")
    upsert_stream(
        apply_stateful_update(by_courier, _update, _OUTPUT_SCHEMA, _STATE_SCHEMA),
        target,
        run,
    )


def read_sessions(table: Table) -> DataFrame:
    """Return all sessions, including open ones."""
    return (
        table.read()
        .where("pings > 0")
        .select(
            "courier_id",
            F.timestamp_seconds("first_s").alias("started_at"),
            F.timestamp_seconds("last_s").alias("ended_at"),
            "pings",
        )
    )


def _preaggregate_time_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch to one row per courier and time bucket before the shuffle.

    This is safe because a bucket is too short to contain a session gap.
    """
    aggs = [
        ("event_time", "max"),
        ("first_s", "min"),
        ("last_s", "max"),
        ("pings", "sum"),
    ]
    for batch in batches:
        by_bucket = pa.table(batch).group_by(["courier_id", "slot"], use_threads=False)
        yield from by_bucket.aggregate(aggs).rename_columns(
            batch.schema.names
        ).to_batches()


def _update(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new partial sessions into a courier's state and emit the changed sessions.

    If a session's start moves earlier, its old key gets a tombstone row with 0 pings.
    """
    previous = list(zip(*state.get)) if state.exists else []
    incoming = (
        zip(*(frame[name].tolist() for name in _SESSION_COLUMNS)) for frame in frames
    )
    sessions = []
    for start_s, end_s, ping_count in sorted(
        previous + [row for rows in incoming for row in rows]
    ):
        if sessions and start_s - sessions[-1][1] <= SESSION_GAP_S:
            start_s, prev_end_s, prev_ping_count = sessions.pop()
            end_s, ping_count = max(end_s, prev_end_s), ping_count + prev_ping_count
        sessions.append((start_s, end_s, ping_count))

    eviction_cutoff_s = state.getCurrentWatermarkMs() // 1000 - SESSION_GAP_S
    if retained := [session for session in sessions if session[1] >= eviction_cutoff_s]:
        state.update(tuple(map(list, zip(*retained))))
        state.setTimeoutTimestamp(1000 * (retained[-1][1] + SESSION_GAP_S + 1))
    else:
        state.remove()
    start_times = {session[0] for session in sessions}
    tombstones = [
        (start_s, end_s, 0)
        for start_s, end_s, _ in previous
        if start_s not in start_times
    ]
    if updates := [*set(sessions).difference(previous), *tombstones]:
        yield pd.DataFrame(updates, columns=_SESSION_COLUMNS).assign(courier_id=key[0])
