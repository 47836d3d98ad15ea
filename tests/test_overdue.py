"""Test overdue order alerts across micro-batches. All messages are synthetic."""

import json
import zlib
from datetime import datetime, timedelta

import pytest

from tests.comparing import as_multiset
from waybill import schemas
from waybill.operators.rows import create_small_table
from waybill.session import SHUFFLE_PARTITIONS, session_setting
from waybill.sources.topics import read_archived_topic
from waybill.streaming import overdue
from waybill.streaming.runs import StreamRun


def at_minute(minute: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minute)


def message(order_id, courier_id, status, minute) -> tuple:
    event = {"order_id": order_id, "courier_id": courier_id, "status": status}
    payload = json.dumps(event | {"ts": f"{at_minute(minute).isoformat()}Z"}).encode()
    return zlib.crc32(payload), at_minute(minute), payload


def expected_alerts(*pickups):
    return as_multiset(
        (order, courier, at_minute(minute), at_minute(minute + 30))
        for order, courier, minute in pickups
    )


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that publishes events, resumes the stream and returns the active alerts."""
    topic_path = str(tmp_path / "topic")
    alerts_table = overdue.alerts_table(spark, str(tmp_path / "alerts"))

    def publish_and_process(*events, **kwargs):
        messages_df = create_small_table(
            spark, [message(*event) for event in events], schemas.MESSAGE.toDDL()
        )
        messages_df.coalesce(1).write.parquet(topic_path, "append")
        stream_run = StreamRun.drain(str(tmp_path / "progress"))
        with session_setting(spark, SHUFFLE_PARTITIONS, "1"):
            overdue.raise_alerts(
                read_archived_topic(spark, topic_path),
                alerts_table,
                stream_run,
                **kwargs,
            )
        return as_multiset(overdue.read_alerts(alerts_table))

    return publish_and_process


def test_state_update_receives_at_most_four_columns_and_no_timestamps(
    send, monkeypatch
):
    original_update = overdue._update

    def update_with_schema_check(key, pdfs, *args, **kwargs):
        pdfs = list(filter(len, pdfs))
        for pdf in pdfs:
            if pdf.shape[1] > 4 or any(dtype.kind == "M" for dtype in pdf.dtypes):
                raise TypeError(f"Costly columns: {pdf.dtypes}")
        return original_update(key, pdfs, *args, **kwargs)

    monkeypatch.setattr(overdue, "_update", update_with_schema_check)
    assert send((1, "K1", "picked_up", 0), (2, "K2", "shipped", 31)) == expected_alerts(
        (1, "K1", 0)
    )


def test_alerts_handle_nulls_duplicates_and_late_events(send):
    max_long = 2**63 - 1
    tied_pickups = [
        (2, courier, "picked_up", 0) for courier in (None, "K2", "K1", "K1")
    ]
    cancelled_order_events = [(3, "K3", "picked_up", 0), (3, None, "canceled", 30)]
    other_events = [
        (max_long, "", "pickup", 0),
        (4, "K4", "pickup", 1),
        (None, "K5", "pickup", 500),
    ]
    assert send(
        *tied_pickups, *cancelled_order_events, *other_events, (5, None, None, 31)
    ) == expected_alerts((2, "K1", 0), (max_long, None, 0))
    late_events = [(2, "K1", "delivered", 0), (3, "K6", "picked_up", -1)]
    assert send(*tied_pickups, *late_events) == expected_alerts(
        (3, "K6", -1), (max_long, None, 0)
    )


def test_events_outside_state_retention_window_are_dropped(send):
    expected = expected_alerts((1, "K1", 200))
    assert (
        send((1, "K1", "picked_up", 200), (2, "K2", "shipped", 240), memory_s=7200)
        == expected
    )
    assert send((1, "K0", "picked_up", 120), memory_s=7200) == expected
    assert send((1, "K0", "picked_up", 121), memory_s=7200) == expected_alerts(
        (1, "K0", 121)
    )
