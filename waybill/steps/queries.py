"""Queries that apply a single step to a whole table in a ``DataFolder``.

Steps that derive a column return it alongside the raw input columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.data_folder import DataFolder
from waybill.functions import numbers, text, times
from waybill.operators import decoding
from waybill.operators.rows import (
    select_existing_columns,
    sort_balanced,
    union_with_label,
)
from waybill.plans import cleaning, extract, publish
from waybill.plans.curate import curate_orders
from waybill.sinks import snapshots
from waybill.sinks.tables import Table
from waybill.sinks.topics import TopicSink
from waybill.streaming import events, landing, runs


def normalize_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each event's status for comparison."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "status", "status", token=text.token
    )


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical status of each order row."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "orders", "status", canonical=text.order_status
    )


def event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical status of each event."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "status", "status", canonical=text.event_status
    )


def normalize_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's name to title case."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "inventory", "name", title=text.title_case
    )


def order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order row's total value from its quantity and price."""
    data = DataFolder(spark, data_dir)
    return _select_raw_and_derived(
        data, "orders", "quantity", "price", total_order_value=numbers.order_value
    )


def fill_missing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's stock level, filling missing values with 0."""
    data = DataFolder(spark, data_dir)
    return _select_raw_and_derived(
        data, "inventory", "stock_level", on_hand=numbers.stock_on_hand
    )


def flag_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-stock flag for each listing."""
    data = DataFolder(spark, data_dir)
    return _select_raw_and_derived(
        data, "inventory", "stock_level", stock_alert_flag=numbers.stock_alert
    )


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order row's timestamp leniently."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "orders", "order_ts", placed_at=times.lenient_time
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ping's timestamp strictly."""
    return _select_raw_and_derived(
        DataFolder(spark, data_dir), "gps", "ts", event_time=times.strict_time
    )


def reformat_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat each listing's update time as an ISO string."""
    data = DataFolder(spark, data_dir)
    return _select_raw_and_derived(
        data, "inventory", "last_update", iso_text=times.day_first_to_iso
    )


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp from the name of each landed GPS file."""
    files = DataFolder(spark, data_dir).landing("gps").files()
    return files.withColumn("file_time", times.file_time("file_name"))


def format_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each status message's publish time as a file name timestamp."""
    messages = DataFolder(spark, data_dir).table("status_messages")
    return messages.select("message_id", times.stamp("publish_time").alias("stamp"))


def format_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format valid pings as outgoing message fields."""
    return publish.ping_fields(DataFolder(spark, data_dir).views.raw_pings)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the raw status events to JSON."""
    return publish.to_json_messages(
        DataFolder(spark, data_dir).landing("status").read_all()
    )


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the latest order snapshot."""
    return DataFolder(spark, data_dir).views.raw_orders


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders within each landed file."""
    orders = DataFolder(spark, data_dir).landing("orders").read()
    return cleaning.deduplicate_orders(orders, within=["file_name"])


def drop_test_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the landed order rows that have a non-test status."""
    return (
        DataFolder(spark, data_dir)
        .landing("orders")
        .read()
        .filter(text.is_real_order("status"))
    )


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw pings whose latitude and longitude are in range."""
    return cleaning.filter_valid_coordinates(
        DataFolder(spark, data_dir).views.raw_pings
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pings with the raw timestamp replaced by the parsed one."""
    return cleaning.clean_pings(DataFolder(spark, data_dir).views.raw_pings)


def project_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the declared columns of the landed status events."""
    raw_events = DataFolder(spark, data_dir).landing("status").read()
    return select_existing_columns(raw_events, schemas.STATUS_EVENT.names)


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order IDs that events are validated against."""
    return DataFolder(spark, data_dir).views.orders.select("order_id")


def filter_events_with_known_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw status events that pass order validation."""
    data = DataFolder(spark, data_dir)
    return cleaning.filter_known_orders(
        data.landing("status").read(), data.views.orders
    )


def join_pings_with_courier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid ping to all clean events of its courier, without writing the result."""
    views = DataFolder(spark, data_dir).views
    return cleaning.join_pings_with_events(
        cleaning.clean_pings(views.raw_pings), views.events
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all status events, validated or not, sorted by order and time."""
    raw_events = DataFolder(spark, data_dir).landing("status").read()
    return sort_balanced(cleaning.normalise_events(raw_events), "order_id", "ts")


def courier_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pings with their source file name, sorted by courier and time."""
    raw_pings = DataFolder(spark, data_dir).landing("gps").read()
    return sort_balanced(cleaning.clean_pings(raw_pings), "courier_id", "event_time")


def count_rows_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows in each dataset."""
    data = DataFolder(spark, data_dir)
    row_count = F.count("*").alias("row_count")
    counts = {
        dataset: data.landing(dataset).read().agg(row_count)
        for dataset in schemas.DATASETS
    }
    return union_with_label(counts, "dataset")


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the order table."""
    orders = DataFolder(spark, data_dir).table("orders_source")
    return orders.orderBy(*map(F.asc_nulls_last, orders.columns)).limit(
        extract.PREVIEW_ROWS
    )


def union_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the inventory documents into one table with a column per key."""
    return extract.flatten_documents(
        DataFolder(spark, data_dir).table("inventory_docs")
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payload fields of accepted status messages into columns."""
    messages = DataFolder(spark, data_dir).table("status_messages")
    return decoding.decode_valid_messages(messages, schemas.STATUS_EVENT)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every GPS message, including its rejection reason, if any."""
    messages = DataFolder(spark, data_dir).table("gps_messages")
    return decoding.decode_messages(messages, schemas.PING).drop("payload")


def route_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the status topic and return the quarantined messages, one row per delivery."""
    data = DataFolder(spark, data_dir)
    landing.land_messages(data.topic("status"), "status", data.lake, data.drain())
    return landing.quarantine_table(
        spark, data.lake.folder("quarantine", "status")
    ).read()


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status topic into a table without decoding it."""
    data = DataFolder(spark, data_dir)
    target = Table(spark, data.output("messages"))
    runs.append_stream(data.topic("status"), target, data.drain())
    return target.read()


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and leniently parsed timestamps of each streamed GPS message."""
    data = DataFolder(spark, data_dir)
    pings = landing.parse_pings(data.topic("gps"))
    target = Table(spark, data.output("times"))
    runs.append_stream(pings.select("ts", "event_time"), target, data.drain())
    return target.read()


def stream_append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream of accepted status messages to a CSV folder."""
    data = DataFolder(spark, data_dir)
    accepted = decoding.decode_valid_messages(
        data.topic("status"), schemas.STATUS_EVENT
    )
    return landing.append_csv(accepted, data.output("status"), data.drain())


def stream_bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land status messages in a two-second run that flushes remaining messages on shutdown."""
    data = DataFolder(spark, data_dir)
    run = runs.StreamRun(
        data.lake.folder("checkpoints", "status"), duration_s=2, interval_s=1
    )
    landing.land_messages(data.topic("status"), "status", data.lake, run)
    return data.lake.landing("status").read_all()


def publish_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the status stream and republish it as JSON messages."""
    data = DataFolder(spark, data_dir)
    messages = publish.to_json_messages(
        publish.event_fields(events.parse_status_events(data.topic("status")))
    )
    data.drain().execute(
        TopicSink("text", {"path": data.output("topic")}).stream_writer(messages)
    )
    return spark.read.text(data.output("topic")).toDF("payload")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed status events to a single new snapshot."""
    data = DataFolder(spark, data_dir)
    folder = data.lake.folder("landing", "status")
    stem = f"status_{snapshots.format_timestamp()}"
    snapshots.write_snapshot(data.landing("status").read_all(), folder, stem)
    return data.lake.landing("status").read_newest()


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all inventory files and write them to one curated CSV table."""
    data = DataFolder(spark, data_dir)
    table = data.lake.curated("inventory")
    table.replace(cleaning.clean_inventory(data.landing("inventory").read()))
    return table.read()


def scan_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated order CSV and read back the typed rows a downstream job would see."""
    data = DataFolder(spark, data_dir)
    curate_orders(data.landing("orders"), data.lake.curated("orders"))
    return data.lake.curated("orders").read()


def _select_raw_and_derived(
    data: DataFolder,
    dataset: str,
    *raw_columns: str,
    **transforms: Callable[..., Column],
) -> DataFrame:
    derived_columns = (
        transform(*map(F.col, raw_columns)).alias(name)
        for name, transform in transforms.items()
    )
    return data.landing(dataset).read().select(*raw_columns, *derived_columns)
