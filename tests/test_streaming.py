"""Tests that streaming jobs match single-pass results across batches, restarts and a crash."""

import os
import signal
import threading
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_matches_sql_definition,
    as_multiset,
    run_sql_definition,
)
from waybill import schemas
from waybill.data_folder import DataFolder
from waybill.files import Folder
from waybill.lake import Lake
from waybill.operators.rows import create_small_table
from waybill.plans.curate import curate_orders
from waybill.sinks.tables import Table
from waybill.sources.topics import (
    MESSAGE_COLUMNS,
    message_rows,
    read_archived_topic,
    read_topic,
)
from waybill.streaming import (
    curation,
    landing,
    latest,
    overdue,
    proof,
    runs,
    sessions,
    windows,
)
from waybill.streaming.queries import land_gps_all_fields
from waybill.streaming.runs import StreamRun
from waybill.streaming.tracking import OrderTracking

NUM_SEGMENTS = 6


class FakeBroker:
    """File-backed broker that publishes both topics in segments aligned by publish time."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.lake = Lake(spark, str(folder))
        self.run = StreamRun.drain(str(folder / "progress"))
        self.output = str(folder / "output")
        self._published = 0
        self._messages = {
            topic: pq.read_table(f"{data_dir}/{topic}_messages.parquet").sort_by(
                "publish_time"
            )
            for topic in ("status", "gps")
        }

    def topic(self, name: str):
        return read_archived_topic(
            self.spark, str(self.folder / name), files_per_batch=1
        )

    def publish(self, *segments: int) -> None:
        times = self._messages["status"]["publish_time"].to_numpy()
        split_times = [
            times[len(times) * i // NUM_SEGMENTS] for i in range(1, NUM_SEGMENTS)
        ]
        for segment in segments:
            self._published += 1
            for topic, messages in self._messages.items():
                bounds = [
                    0,
                    *messages["publish_time"].to_numpy().searchsorted(split_times),
                    len(messages),
                ]
                path = self.folder / topic / f"{self._published}.parquet"
                path.parent.mkdir(exist_ok=True)
                pq.write_table(messages[bounds[segment] : bounds[segment + 1]], path)
                os.utime(path, (self._published, self._published))

    def state_rows(self) -> int:
        operators = self.spark.read.load(
            self.run.checkpoint, "state-metadata"
        ).collect()
        reader = self.spark.read.format("statestore").option(
            "path", self.run.checkpoint
        )
        return sum(
            reader.load(operatorId=op.operatorId, storeName=op.stateStoreName).count()
            for op in operators
        )


def make_table_job_runner(job, open_table, topic, read=Table.read):
    def run(broker: FakeBroker):
        table = open_table(broker.spark, broker.output)
        job(broker.topic(topic), table, broker.run)
        return read(table)

    return run


def make_landing_job_runner(topic):
    def run(broker: FakeBroker):
        landing.land_messages(broker.topic(topic), topic, broker.lake, broker.run)
        return broker.lake.landing(topic).read_all()

    return run


def ingest(broker: FakeBroker):
    return landing.ingest_gps_stream(broker.topic("gps"), broker.output, broker.run)


def quarantine(broker: FakeBroker):
    table = landing.quarantine_table(broker.spark, broker.output)
    landing.quarantine_messages(
        {t: broker.topic(t) for t in ("status", "gps")}, table, broker.run
    )
    return landing.read_quarantine(table)


def curate_status(broker: FakeBroker):
    orders = broker.lake.curated("orders")
    events = Table(broker.spark, broker.output)
    if not orders.exists():
        curate_orders(
            DataFolder(broker.spark, broker.data_dir).landing("orders"), orders
        )
    curation.curate_status(broker.topic("status"), orders, events, broker.run)
    return events.read()


def delivery_proof(broker: FakeBroker):
    table = Table(broker.spark, broker.output)
    proof.collect_delivery_proof(
        broker.topic("status"), broker.topic("gps"), table, broker.run
    )
    return proof.read_delivery_proof(table)


def order_tracking(broker: FakeBroker):
    tracking = OrderTracking(broker.spark, broker.output)
    # With no per-batch file limit, the ping stream runs ahead of the status stream.
    pings = read_archived_topic(broker.spark, str(broker.folder / "gps"))
    tracking.follow(broker.topic("status"), pings, broker.run)
    return tracking.read()


JOBS = {
    "ingest_gps_stream": ingest,
    "land_gps_messages": make_landing_job_runner("gps"),
    "land_status_messages": make_landing_job_runner("status"),
    "quarantine_messages": quarantine,
    "stream_curate_status": curate_status,
    "stream_curate_pings": make_table_job_runner(
        curation.curate_pings, curation.pings_table, "gps"
    ),
    "stream_order_state": make_table_job_runner(
        latest.track_order_state, latest.order_state_table, "status"
    ),
    "stream_courier_positions": make_table_job_runner(
        latest.track_courier_positions, latest.courier_positions_table, "gps"
    ),
    "stream_status_counts": make_table_job_runner(
        windows.count_statuses, windows.status_counts_table, "status"
    ),
    "stream_active_couriers": make_table_job_runner(
        windows.count_active_couriers, windows.active_couriers_table, "gps"
    ),
    "stream_courier_sessions": make_table_job_runner(
        sessions.track_sessions, sessions.sessions_table, "gps", sessions.read_sessions
    ),
    "stream_delivery_proof": delivery_proof,
    "stream_overdue_deliveries": make_table_job_runner(
        overdue.raise_alerts, overdue.alerts_table, "status", overdue.read_alerts
    ),
    "stream_order_tracking": order_tracking,
}
BOUNDED = [
    "stream_status_counts",
    "stream_active_couriers",
    "stream_courier_sessions",
    "stream_delivery_proof",
    "stream_overdue_deliveries",
]


@pytest.fixture
def broker(spark, awkward_dir, tmp_path) -> FakeBroker:
    return FakeBroker(spark, awkward_dir, tmp_path)


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that crashes a stream between the sink commit and the checkpoint commit."""
    original_create = Folder.create

    def create_then_fail(*args):
        original_create(*args)
        raise OSError("made-up crash")

    def run(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create", create_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(*args)

    return run


@pytest.mark.parametrize("name", JOBS)
def test_results_are_consistent_across_batches_restarts_and_replays(
    broker, crash_after_commit, name
):
    job = JOBS[name]
    broker.publish(0, 1, 2)
    job(broker)
    broker.publish(3, 4, 5)
    if job is not ingest:
        crash_after_commit(job, broker)
    assert_matches_sql_definition(job(broker), name, broker.data_dir)

    if name in BOUNDED:
        # Advance the watermark with much later synthetic messages to evict all older state.
        payload = b'{"order_id":1,"courier_id":"K","lat":1,"lon":1,"status":"delivered","ts":"%s"}'
        for i in range(3):
            timestamp = f"2025-09-0{i + 1}T00:00:00Z"
            message = {"message_id": [i], "payload": [payload % timestamp.encode()]}
            message["publish_time"] = pa.array([timestamp]).cast(
                pa.timestamp("us", "UTC")
            )
            for topic in ("status", "gps"):
                pq.write_table(
                    pa.table(message), broker.folder / topic / f"later{i}.parquet"
                )
        job(broker)
        assert broker.state_rows() < 60


def test_redelivered_messages_are_deduplicated_across_runs(
    spark, broker, crash_after_commit
):
    accepted = landing.status_messages_table(spark, broker.output)
    rejected = landing.quarantine_table(
        spark, broker.lake.folder("quarantine", "status")
    )

    def run_job():
        landing.ingest_status_once(
            broker.topic("status"), accepted, rejected, broker.run
        )

    broker.publish(0, 1, 2)
    run_job()
    broker.publish(3, 4, 5, 0)
    crash_after_commit(run_job)
    run_job()
    commits = sorted(Path(broker.output).iterdir())
    run_job()
    assert sorted(Path(broker.output).iterdir()) == commits
    assert as_multiset(accepted.read()) == as_multiset(
        set(run_sql_definition("accepted_status_messages", broker.data_dir))
    )
    assert as_multiset(rejected.read()) == as_multiset(
        set(run_sql_definition("route_bad_messages", broker.data_dir))
    )


@pytest.mark.parametrize("stop", [None, signal.SIGINT, signal.SIGTERM])
def test_graceful_shutdown_flushes_messages_received_after_last_batch(
    spark, tmp_path, stop
):
    topic_dir = tmp_path / "topic"
    lake = Lake(spark, str(tmp_path))
    topic_dir.mkdir()
    # The second line is deliberately malformed.
    (topic_dir / "1").write_text('{"order_id": 1, "extra": 2}\nkeepalive\n')

    def publish_after_first_batch():
        while not list(tmp_path.glob("progress/offsets/0")):
            time.sleep(0.01)
        time.sleep(1)
        (topic_dir / "2").write_text('{"ts": "t", "order_id": 2}\n')
        if stop:
            signal.raise_signal(stop)

    threading.Thread(target=publish_after_first_batch, daemon=True).start()
    run = StreamRun(
        str(tmp_path / "progress"), duration_s=120 if stop else 5, interval_s=3600
    )
    messages = read_topic(spark, "text", {"path": str(topic_dir)})
    result = landing.land_messages(messages, "status", lake, run)
    assert (result.accepted, result.rejected) == (2, 1)
    parts = sorted(Path(lake.folder("landing", "status")).glob("status_*.csv/*.csv"))
    header = "order_id,courier_id,status,ts\n"
    assert [part.read_text() for part in parts] == [
        header + "1,,,\n",
        header + "2,,,t\n",
    ]
    assert len(lake.landing("status").snapshots()) == 2


def test_time_limited_run_leaves_backlog_for_next_run(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    for order_id in range(10):
        (tmp_path / "topic" / str(order_id)).write_text(f'{{"order_id": {order_id}}}')
    lake = Lake(spark, str(tmp_path))
    checkpoint = str(tmp_path / "progress")
    messages = read_topic(
        spark, "text", {"path": f"{tmp_path}/topic", "maxFilesPerTrigger": "1"}
    )
    first_run = landing.land_messages(
        messages, "status", lake, StreamRun(checkpoint, 0.3, 0.01)
    )
    landing.land_messages(messages, "status", lake, StreamRun.drain(checkpoint))
    assert (
        0 < first_run.accepted <= 5
        and landing.count_consumed_messages(spark, StreamRun(checkpoint)) == 10
    )
    assert as_multiset(lake.landing("status").read().select("order_id")) == as_multiset(
        zip(range(10))
    )


@pytest.mark.parametrize("disorder_s", [600, 10 * 86_400])
def test_out_of_order_messages_are_counted_or_logged_as_late(
    broker, caplog, disorder_s
):
    broker.publish(5, 4, 0, 1, 2, 3)
    broker.run = replace(broker.run, disorder_s=disorder_s)
    actual_count = sum(
        row.messages for row in JOBS["stream_status_counts"](broker).collect()
    )
    total_count = sum(
        row.messages
        for row in run_sql_definition("stream_status_counts", broker.data_dir)
    )
    assert (
        (actual_count < total_count)
        == ("late rows" in caplog.text)
        == (disorder_s == 600)
    )


def test_landing_preserves_all_ping_fields(spark, tmp_path):
    payloads = [
        r'{"lat": 1, "v": 1, "v": 1.50, "V": {"a b": [1e3, "\u00e9 "]}, "none": null, "blank": ""}',
        r'{"LAT": "x", "a,\n\"b": " \r\n ", "": true, "file_name": "f", "\u0074s": "t"}',
        '{"lat": 2}',
        "{}",
        '{"lat": "north", "lost": 1}',
    ]
    messages = [
        (n, datetime(2025, 3, 1), payload.encode())
        for n, payload in enumerate(payloads)
    ]
    messages_df = create_small_table(spark, messages, schemas.MESSAGE.toDDL())
    messages_df.write.parquet(str(tmp_path / "gps_messages.parquet"))
    fields = land_gps_all_fields(spark, str(tmp_path)).drop("courier_id", "lon")
    edge_case_fields = {"LAT": "x", 'a,\n"b': " \r\n ", "": "true", "file_name": "f"}
    assert as_multiset(fields) == as_multiset(
        [(1, None, "v", "1.50"), (1, None, "V", r'{"a b":[1e3,"\u00e9 "]}')]
        + [(None, "t", *field) for field in edge_case_fields.items()]
        + [(2, None, None, None), (None,) * 4]
    )


def test_fully_rejected_batch_writes_no_landing_file(spark, tmp_path):
    (tmp_path / "1.txt").write_text("keepalive\n")
    lake = Lake(spark, str(tmp_path / "lake"))
    run = StreamRun.drain(str(tmp_path / "progress"))
    messages = read_topic(spark, "text", {"path": f"{tmp_path}/*.txt"})
    landing.land_messages(messages, "gps", lake, run)
    assert lake.landing("gps").files().count() == 0


@pytest.mark.parametrize(
    ("connector", "time_column", "bytes_column"),
    [("kafka", "timestamp", "value"), ("pubsublite", "publish_timestamp", "data")],
)
def test_message_ids_are_unique_across_partitions(
    spark, connector, time_column, bytes_column
):
    records = spark.range(2).selectExpr(
        "int(id)", "7L", "timestamp_seconds(0)", "binary('{}')"
    )
    records = records.toDF("partition", "offset", time_column, bytes_column)
    messages = message_rows(records, MESSAGE_COLUMNS[connector]).drop("publish_time")
    assert as_multiset(messages) == as_multiset([(7, b"{}"), (2**48 + 7, b"{}")])


def test_unknown_connector_requires_column_mapping(spark):
    with pytest.raises(ValueError, match="rate"):
        read_topic(spark, "rate", {})
    stream = read_topic(
        spark, "rate", {}, columns=["value", "timestamp", "string(value)"]
    )
    assert stream.columns == ["message_id", "publish_time", "payload"]


def test_new_checkpoint_is_not_treated_as_replay(spark, broker):
    broker.publish(0)
    table = Table(spark, broker.output)
    row_counts = []
    for checkpoint in ("one", "two"):
        runs.append_stream(
            broker.topic("gps"), table, StreamRun.drain(broker.folder / checkpoint)
        )
        row_counts.append(table.read().count())
    assert row_counts[1] == 2 * row_counts[0] > 0
