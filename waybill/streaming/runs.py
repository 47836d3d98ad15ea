"""Run a streaming query indefinitely, for a fixed duration, or until its input is drained."""

import logging
import math
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.session import SHUFFLE_PARTITIONS, session_setting, task_count
from waybill.sinks.tables import Table

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_S = 30
DEFAULT_MAX_OUT_OF_ORDER_S = 600
POLL_INTERVAL_S = 0.2

# Used for this library's streams only, and only where the cluster has not set a value.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state store preallocates 4 MB of disk, and a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Only timers need no-data batches. Otherwise state eviction can wait for the next batch of data.
NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and timing settings for a streaming query.

    If ``duration_s`` is None, the query runs until it receives a stop signal. ``interval_s`` is
    the trigger interval, or None for the job's default. Each job needs its own checkpoint folder,
    outside its output; a later run with the same folder resumes where this one stopped.

    ``disorder_s`` is how far out of publish order messages may be read, for example when a backlog
    is consumed one partition at a time. Jobs with bounded state drop messages that arrive later
    than that and log a warning.
    """

    checkpoint: str
    duration_s: float | None = None
    interval_s: float | None = None
    disorder_s: int = DEFAULT_MAX_OUT_OF_ORDER_S

    @classmethod
    def drain(cls, checkpoint: str) -> "StreamRun":
        """Create a run that processes all available data and then stops."""
        return cls(checkpoint, duration_s=0)

    def execute(
        self,
        writer: DataStreamWriter,
        interval_s: float = DEFAULT_INTERVAL_S,
        has_timers: bool = False,
    ) -> None:
        """Run the query until its input is drained, its duration elapses or a stop signal arrives.

        In the last two cases it finishes the current batch and runs one more for newly arrived
        data. Any backlog beyond the source's per-batch limit is left for the next run.
        """
        writer = writer.option("checkpointLocation", str(self.checkpoint))

        def run_query(should_stop: Callable[[], bool], **trigger) -> None:
            _monitor_query(
                _start_query(writer.trigger(**trigger), has_timers), should_stop
            )

        with _handle_stop_signals() as stop_event:
            if self.duration_s == 0:
                run_query(stop_event.is_set, availableNow=True)
            else:
                deadline = time.monotonic() + (self.duration_s or math.inf)
                interval = f"{int(1000 * (self.interval_s or interval_s))} milliseconds"
                run_query(
                    lambda: stop_event.is_set() or time.monotonic() >= deadline,
                    processingTime=interval,
                )
                # The first trigger fires immediately and, unlike ``once``, honors the batch limit.
                run_query(lambda: True, processingTime="1000 days")


def _monitor_query(query: StreamingQuery, should_stop: Callable[[], bool]) -> None:
    """Poll until the query ends or ``should_stop`` is true, then stop after the current batch."""
    last_logged_ts = ""

    def get_last_trigger_ts() -> str:
        return (query.lastProgress or {}).get("timestamp", "")

    def wait_until(condition: Callable[[], bool]) -> None:
        nonlocal last_logged_ts
        is_done = False
        while not is_done:
            is_done = query.awaitTermination(POLL_INTERVAL_S) or condition()
            if get_last_trigger_ts() > last_logged_ts:
                last_logged_ts = _log_dropped_late_rows(query, last_logged_ts)

    try:
        wait_until(should_stop)
        completed_ts = get_last_trigger_ts()
        wait_until(
            lambda: query.status["message"].startswith("Waiting")
            or get_last_trigger_ts() > completed_ts
        )
    finally:
        query.stop()


def _log_dropped_late_rows(query: StreamingQuery, since: str) -> str:
    """Log watermark drop counts for batches after ``since``; return the latest batch timestamp."""
    batches = [batch for batch in query.recentProgress if batch.timestamp > since]
    for batch in batches:
        if count := sum(
            operator.numRowsDroppedByWatermark for operator in batch.stateOperators
        ):
            log.warning(
                "Batch %d dropped %d late rows; allow more disorder",
                batch.batchId,
                count,
            )
    return batches[-1].timestamp


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Only the main thread receives signals."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _start_query(writer: DataStreamWriter, has_timers: bool) -> StreamingQuery:
    """Start a query with temporary session settings, which it copies on startup."""
    spark = SparkSession.active()
    query_conf = {
        SHUFFLE_PARTITIONS: str(task_count(spark)),
        NO_DATA_BATCHES_CONF: str(has_timers),
    }
    with _start_lock, ExitStack() as stack:
        for name, value in (STREAM_SETTINGS | query_conf).items():
            if spark.conf.get(name, None) is None:
                stack.enter_context(session_setting(spark, name, value))
        return writer.start()


def get_query_id(batch: DataFrame) -> str:
    """Return the batch's streaming query ID, which is stable for the lifetime of its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def build_commit_metadata(batch: DataFrame, batch_id: int) -> dict[str, int]:
    """Build the metadata committed with a batch, mapping its query ID to its batch ID."""
    return {get_query_id(batch): batch_id}


def is_batch_committed(table: Table, batch: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is a replay of one committed to the table before a crash."""
    return table.notes().get(get_query_id(batch), -1) >= batch_id


def add_once(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Write a batch to a table idempotently, skipping the write if it is already committed."""
    if is_batch_committed(table, batch, batch_id):
        # A replayed batch must still be evaluated to rebuild the query's state.
        batch.write.format("noop").mode("append").save()
    else:
        row_count = table.add(batch, **build_commit_metadata(batch, batch_id))
        log.info("Batch %d wrote %d rows to %s", batch_id, row_count, table)


def upsert_stream(df: DataFrame, table: Table, run: StreamRun) -> None:
    """Upsert the rows updated by each batch of a streaming aggregation."""
    run.execute(
        df.writeStream.outputMode("update").foreachBatch(partial(add_once, table))
    )


def append_stream(df: DataFrame, table: Table, run: StreamRun) -> None:
    """Append the rows of each batch."""
    run.execute(df.writeStream.foreachBatch(partial(add_once, table)))
