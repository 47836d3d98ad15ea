"""Edge case tests for proof of delivery. All messages, including malformed ones, are synthetic."""

import json
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import SparkFiles

from tests.comparing import as_multiset
from waybill import schemas
from waybill.operators.rows import create_small_table
from waybill.session import SHUFFLE_PARTITIONS, session_setting
from waybill.streaming.queries import stream_delivery_proof

NOON = datetime(2025, 3, 1, 12)


def message(message_id: int, courier_id, offset_s: int = 0, **fields) -> tuple:
    timestamp = NOON + timedelta(seconds=offset_s)
    payload = {"courier_id": courier_id, "ts": f"{timestamp.isoformat()}Z", **fields}
    return message_id, timestamp, json.dumps(payload).encode()


@pytest.fixture
def prove(spark, tmp_path):
    """Return a function that streams both topics and returns (status, GPS) message ID pairs."""

    def run(status_messages, pings):
        for topic, messages in {"status": status_messages, "gps": pings}.items():
            df = create_small_table(spark, messages, schemas.MESSAGE.toDDL())
            df.write.parquet(str(tmp_path / f"{topic}_messages.parquet"))
        with session_setting(spark, SHUFFLE_PARTITIONS, "2"):
            proof = stream_delivery_proof(spark, str(tmp_path))
        return as_multiset(proof.select("status_message_id", "gps_message_id"))

    return run


def test_delivery_proof_handles_nulls_duplicates_and_malformed_messages(prove):
    couriers = list(enumerate(["K1", None, "", 5.0]))
    status_messages = [
        message(index, courier, status="delivered") for index, courier in couriers
    ]
    pings = [
        message(10 + index, courier, 120, lat=1, lon=2) for index, courier in couriers
    ]
    pings += [message(20, "5.0", -120, lat=0, lon=0), message(21, "5", lat=1, lon=2)]
    pings += [message(22, "K1", 121, lat=1, lon=2), message(23, "K1", lat="1", lon=2)]
    malformed = [(30, NOON, b""), (31, NOON, None), (32, NOON, b"{")]
    assert prove(2 * status_messages + malformed, 2 * pings + malformed) == as_multiset(
        [(0, 10), (1, None), (2, None), (3, 13), (3, 20)]
    )


def test_state_stores_do_not_preallocate_disk_space(prove):
    prove([message(1, "K1", status="delivered")], [message(2, "K1", lat=1, lon=2)])
    sizes = []
    for folder, _, names in Path(SparkFiles.getRootDirectory()).parent.walk():
        # Spark deletes the state stores of earlier streams in the background.
        with suppress(FileNotFoundError):
            sizes += [
                512 * (folder / n).stat().st_blocks for n in names if "MANIFEST" in n
            ]
    assert sizes and max(sizes) < 2**20
