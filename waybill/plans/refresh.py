"""Run the end-to-end pipeline: extract, land and curate."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.files import Folder
from waybill.lake import Lake
from waybill.plans.curate import curate_all
from waybill.plans.extract import snapshot_inventory, snapshot_orders
from waybill.session import observe_row_count, run_concurrently
from waybill.sinks.curated import CuratedFolder
from waybill.streaming.landing import land_messages, count_consumed_messages
from waybill.streaming.runs import StreamRun

REPORT = "dataset string, rows_source long, rows_landed long, rows_written long"


class RefreshResult(NamedTuple):
    """Row counts for one dataset at the source, landing and curated stages."""

    dataset: str
    rows_source: int
    rows_landed: int
    rows_written: int


def refresh_from_sources(
    lake: Lake,
    orders: DataFrame,
    inventory_docs: DataFrame,
    status_topic: DataFrame,
    gps_topic: DataFrame,
    run_time: datetime | None = None,
    compress_pings: bool = True,
) -> list[RefreshResult]:
    """Snapshot both source stores and drain both topics concurrently, then curate the landed data.

    The streams resume from their checkpoints, so a rerun never lands a message twice.

    Across the full history, each ping fans out to one row per event of its courier, so that table's
    CSV part files are gzipped unless ``compress_pings`` is false.
    """

    def get_curated_folder(dataset: str) -> CuratedFolder:
        return lake.curated(dataset, compressed=compress_pings and dataset == "gps")

    def extract_orders() -> int:
        folder = lake.folder("landing", "orders")
        existing_files = {entry.name for entry in Folder(lake.spark, folder).entries()}
        snapshot = snapshot_orders(orders, folder, run_time)
        # A snapshot with the same timestamp is reused without reading the source, so count it here.
        return (
            orders.count()
            if snapshot.file_name in existing_files
            else snapshot.row_count
        )

    def extract_inventory() -> int:
        observed, get_row_count = observe_row_count(inventory_docs)
        snapshot_inventory(observed, lake.folder("landing", "inventory"), run_time)
        return get_row_count()

    def drain_topic(topic: str, messages: DataFrame) -> int:
        run = StreamRun.drain(lake.folder("checkpoints", f"land-{topic}"))
        land_messages(messages, topic, lake, run)
        return count_consumed_messages(lake.spark, run)

    source_counts = run_concurrently(
        lake.spark,
        extract_orders,
        extract_inventory,
        partial(drain_topic, "status", status_topic),
        partial(drain_topic, "gps", gps_topic),
    )
    results = curate_all(lake.landing, get_curated_folder, all_event_files=True)
    return [
        RefreshResult(
            result.dataset, source_count, result.rows_loaded, result.rows_written
        )
        for result, source_count in zip(results, source_counts, strict=True)
    ]
