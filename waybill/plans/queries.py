"""Batch job entry points for a ``DataFolder``. Jobs that write output read it back and return it."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import schemas
from waybill.analytics.profiles import profile_columns
from waybill.data_folder import DataFolder
from waybill.operators.decoding import decode_messages
from waybill.operators.rows import create_small_table, union_with_label
from waybill.plans import (
    compaction,
    curate,
    extract,
    inventory_history,
    mart,
    order_history,
    publish,
    recovery,
    refresh,
    status_history,
)
from waybill.plans.early_events import EarlyEvents
from waybill.sinks.curated import CuratedFolder
from waybill.sinks.snapshots import read_snapshot
from waybill.sinks.tables import Table
from waybill.sinks.topics import TopicSink


def snapshot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full orders table to a new timestamped CSV snapshot.

    The snapshot is the raw input to curation, so duplicates, test orders and dirty values are
    preserved. The only change is that empty strings become null.
    """
    data = DataFolder(spark, data_dir)
    orders = data.table("orders_source")
    folder = data.lake.folder("landing", "orders")
    file_name = extract.snapshot_orders(orders, folder).file_name
    return read_snapshot(spark, f"{folder}/{file_name}", orders.schema)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the inventory documents into a new timestamped CSV snapshot.

    The file has a column for every key found in any document. The result contains only the six
    declared columns, with IDs and stock levels parsed as integers.
    """
    data = DataFolder(spark, data_dir)
    folder = data.lake.folder("landing", "inventory")
    file_name = extract.snapshot_inventory(
        data.table("inventory_docs"), folder
    ).file_name
    return data.lake.landing("inventory").read([file_name]).drop("file_name")


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated orders table from the latest order snapshot.

    Keeps the latest row per order, then drops test orders and orders with no status. The rest get
    a canonical status, a timestamp and a ``total_order_value``.
    """
    return _build_curated_orders(DataFolder(spark, data_dir), "csv").read()


def curate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated inventory table, with out-of-stock alerts, from the latest snapshot.

    No rows are dropped. Names and categories are title-cased, missing stock defaults to 0 (which
    triggers the alert), and update times are formatted as ISO strings.
    """
    data = DataFolder(spark, data_dir)
    inventory = data.lake.curated("inventory")
    curate.curate_inventory(data.landing("inventory"), inventory)
    return inventory.read()


def curate_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order timelines from the latest status file.

    Curates orders first and keeps only their events, including duplicates. Statuses are
    normalized, and timestamps that do not match the wire format become null.
    """
    return _build_curated_events(
        DataFolder(spark, data_dir), "csv", all_files=False
    ).read()


def curate_gps_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the valid pings in the latest GPS file with their courier's status events.

    Curates orders and status events first. Pings are left-joined to events on courier, regardless
    of time, so each ping appears once per event, or once with nulls if there is no match.
    """
    return _build_curated_pings(
        DataFolder(spark, data_dir), "csv", all_files=False
    ).read()


def backfill_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order timelines from every landed status file.

    Regular curation reads only the latest file; use this to get the full history.
    """
    return _build_curated_events(
        DataFolder(spark, data_dir), "parquet", all_files=True
    ).read()


def backfill_gps_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched pings from every landed GPS and status file.

    A courier with p valid pings and e cleaned events produces p * e rows, or p rows if e is 0.
    """
    return _build_curated_pings(
        DataFolder(spark, data_dir), "parquet", all_files=True
    ).read()


def curate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all four datasets in one run and return a per-dataset report.

    The report lists the source file and the number of rows loaded, written, and written without a
    timestamp, so that a scheduler can alert on sudden changes.
    """
    data = DataFolder(spark, data_dir)
    return create_small_table(
        spark, curate.curate_all(data.landing, data.lake.curated), curate.REPORT_SCHEMA
    )


def profile_curated_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four curated CSV folders to validate what consumers will read.

    Runs curation twice into the same folders and then reads every file in them, so any stale
    output from the first run would show up in the counts.
    """
    data = DataFolder(spark, data_dir)
    for _ in range(2):
        curate.curate_all(data.landing, data.lake.curated)
    profiles = {
        name: profile_columns(data.lake.curated(name).read())
        for name in schemas.DATASETS
    }
    return union_with_label(profiles, "dataset")


def load_delivery_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting mart and return its order facts joined to their dimensions.

    Each order includes the customer's first order date, the item's category as of order time, the
    wait time for a courier, and the delivery duration and distance.
    """
    data = DataFolder(spark, data_dir)
    mart.load_delivery_mart(data.views, data.output("mart"))
    return mart.read_mart(spark, data.output("mart"))


def hold_early_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer status events for unknown orders until the order appears in a snapshot.

    Loads the files up to the first order snapshot, then the rest in a second run. Each distinct
    event records when it landed and whether it was admitted immediately, released later or is
    still held.
    """
    data = DataFolder(spark, data_dir)
    orders = data.landing("orders")
    event_buffer = EarlyEvents(spark, data.output("early_events"))
    first_epoch_s = min(
        (snapshot.epoch_s for snapshot in orders.snapshots()), default=0
    )
    for cutoff in (datetime.fromtimestamp(first_epoch_s, UTC), None):
        event_buffer.load(orders, data.landing("status"), cutoff)
    return event_buffer.read()


def refresh_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, land and curate all datasets, and report the row counts at each stage.

    Populates an empty lake from the sources alone and curates all event batches.
    """
    data = DataFolder(spark, data_dir)
    source_tables = data.table("orders_source"), data.table("inventory_docs")
    topics = data.topic("status"), data.topic("gps")
    report = refresh.refresh_from_sources(data.lake, *source_tables, *topics)
    return create_small_table(spark, report, refresh.REPORT)


def load_new_status_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed status files into a deduplicated history table.

    The backlog is processed in two loads; the second reads only the remaining files. Events need
    an order ID and a parseable timestamp. ``copies`` counts the source rows merged into each event.
    """
    data = DataFolder(spark, data_dir)
    landing = data.landing("status")
    history = status_history.history_table(spark, data.output("status_history"))
    files_per_load = math.ceil(landing.files().count() / 2)
    status_history.load_new_status_files(
        landing, history, files_per_load=files_per_load
    )
    return history.read()


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order snapshots, oldest first, into one table of every order ever seen.

    Unlike in the curated table, orders removed from the source are soft-deleted: they keep their
    last values, with ``is_deleted`` set. ``first_seen`` and ``last_seen`` are snapshot timestamps.
    """
    data = DataFolder(spark, data_dir)
    current_orders = Table(spark, data.output("current_orders"))
    order_history.upsert_orders(data.landing("orders"), current_orders)
    return current_orders.read()


def order_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change data capture (CDC) feed from the full order snapshots.

    Returns one row per order inserted, updated or deleted since the previous snapshot, with its
    status and value before and after, for consumers that cannot afford a full reload.
    """
    return order_history.order_changes(DataFolder(spark, data_dir).landing("orders"))


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stock level per item and warehouse for each inventory snapshot.

    ``stock_change`` is the delta from the immediately preceding snapshot, or null if the listing
    was missing from that snapshot.
    """
    data = DataFolder(spark, data_dir)
    positions = inventory_history.positions_table(spark, data.output("stock_positions"))
    inventory_history.load_stock_positions(data.landing("inventory"), positions)
    return positions.read()


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each inventory listing with its validity period (SCD Type 2).

    A version spans consecutive snapshots with the same stock level and category, which supports
    point-in-time stock queries with far fewer rows than the snapshots contain.
    """
    data = DataFolder(spark, data_dir)
    versions = inventory_history.versions_table(spark, data.output("stock_history"))
    inventory_history.merge_stock_history(data.landing("inventory"), versions)
    return versions.read()


def compact_gps_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the depots' small GPS files into one typed table, partitioned by date.

    Each file is parsed using its own header, and every record is kept with its ``file_path``.
    """
    data = DataFolder(spark, data_dir)
    pings = compaction.pings_by_date_table(spark, data.output("uploaded_pings"))
    compaction.compact_gps_files(data.table("csv_files"), pings)
    return pings.read()


def publish_gps_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed pings to a topic, for example to backfill a new consumer.

    Sends pings with valid coordinates and timestamps. Returns each ``payload`` and its parsed fields.
    """
    data = DataFolder(spark, data_dir)
    return _published(data, publish.ping_fields(data.views.raw_pings), schemas.PING)


def publish_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned status history for downstream consumers.

    Returns each ``payload`` and its parsed fields.
    """
    data = DataFolder(spark, data_dir)
    return _published(
        data, publish.event_fields(data.views.events), schemas.STATUS_EVENT
    )


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages from both topics for replay, where the fix is unambiguous."""
    data, repaired = DataFolder(spark, data_dir), {}
    for topic in ("status", "gps"):
        decoded = decode_messages(
            data.table(f"{topic}_messages"), schemas.DATASETS[topic]
        )
        rejected = (
            decoded.dropna(subset="reason").select(*schemas.MESSAGE.names).distinct()
        )
        repaired[topic] = recovery.repair_messages(rejected, schemas.DATASETS[topic])
    return union_with_label(repaired, "topic")


def recover_uploaded_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings from depot uploads that fill gaps in the landed GPS tracks."""
    data = DataFolder(spark, data_dir)
    return recovery.recover_uploaded_pings(
        data.table("csv_files"), data.views.raw_pings
    )


def _build_curated_orders(data: DataFolder, file_format: str) -> CuratedFolder:
    orders = CuratedFolder(data.spark, data.output("orders"), file_format)
    curate.curate_orders(data.landing("orders"), orders)
    return orders


def _build_curated_events(
    data: DataFolder, file_format: str, all_files: bool
) -> CuratedFolder:
    orders = _build_curated_orders(data, file_format)
    events = CuratedFolder(data.spark, data.output("status"), file_format)
    curate.curate_status_events(data.landing("status"), orders, events, all_files)
    return events


def _build_curated_pings(
    data: DataFolder, file_format: str, all_files: bool
) -> CuratedFolder:
    events = _build_curated_events(data, file_format, all_files)
    pings = CuratedFolder(data.spark, data.output("gps"), file_format)
    curate.curate_gps_events(data.landing("gps"), events, pings, all_files)
    return pings


def _published(data: DataFolder, fields: DataFrame, schema: StructType) -> DataFrame:
    topic_path = data.output("topic")
    TopicSink("text", {"path": topic_path}).publish(publish.to_json_messages(fields))
    messages = data.spark.read.text(topic_path).select(F.col("value").alias("payload"))
    return messages.select("payload", F.inline(F.array(F.from_json("payload", schema))))
