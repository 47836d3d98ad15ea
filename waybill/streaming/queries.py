"""Run the streaming jobs to completion over the archived topics of a ``DataFolder``.

Each function reads back and returns its job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.data_folder import DataFolder
from waybill.plans.curate import curate_orders
from waybill.sinks.curated import CuratedFolder
from waybill.sinks.tables import Table
from waybill.sources.landing import CsvFolder
from waybill.streaming import (
    curation,
    landing,
    latest,
    overdue,
    proof,
    sessions,
    windows,
)
from waybill.streaming.runs import StreamRun
from waybill.streaming.tracking import OrderTracking


def ingest_gps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every GPS message to a CSV folder, as a raw feed with an event time.

    Nothing is filtered: an undecodable message produces a row of nulls.
    """
    data = DataFolder(spark, data_dir)
    return landing.ingest_gps_stream(
        data.topic("gps"), data.output("pings"), data.drain()
    )


def land_gps_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GPS topic to the landing zone as timestamped CSV batches for curation.

    Undecodable messages are quarantined. Redelivered, late and out-of-range pings are all kept.
    """
    return _landed(DataFolder(spark, data_dir), "gps")


def land_gps_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the GPS topic in two runs, and return the stored fields that are not in the schema.

    A short run is followed by one that drains the topic. Each message produces one row per
    non-null extra field, spelled as it was sent, or one row with nulls if it has none.
    """
    data = DataFolder(spark, data_dir)
    for run in (StreamRun(data.drain().checkpoint, duration_s=1), data.drain()):
        landing.land_gps_bounded(data.topic("gps"), data.lake, run)
    csv_folder = CsvFolder(
        spark, data.lake.folder("landing", "gps"), schemas.PING, further="map"
    )
    extra_fields = F.explode_outer(
        F.map_filter("further", lambda _, value: value.isNotNull())
    )
    return csv_folder.read().select(
        *schemas.PING.names, extra_fields.alias("field_name", "field_value")
    )


def land_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status topic to the landing zone as timestamped CSV batches for curation.

    Undecodable messages are quarantined. The rest are written as is, in the four schema columns.
    """
    return _landed(DataFolder(spark, data_dir), "status")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages from both topics for repair and replay.

    Returns one row per message, with the rejection reason, original bytes and delivery count.
    """
    data = DataFolder(spark, data_dir)
    quarantine = landing.quarantine_table(spark, data.output("quarantine"))
    topics = {name: data.topic(name) for name in ("status", "gps")}
    landing.quarantine_messages(topics, quarantine, data.drain())
    return landing.read_quarantine(quarantine)


def stream_curate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate status messages as they arrive, so timelines do not have to wait for a batch run.

    Events must match a curated order and have a parseable timestamp. They are deduplicated across
    redeliveries, resends and formatting differences.
    """
    data = DataFolder(spark, data_dir)
    orders = CuratedFolder(spark, data.output("orders"), "parquet")
    events = Table(spark, data.output("events"))
    curate_orders(data.landing("orders"), orders)
    curation.curate_status(data.topic("status"), orders, events, data.drain())
    return events.read()


def stream_curate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and store GPS messages as they arrive.

    A ping whose event time is over an hour from its publish time is stored separately as not
    ``timely``: either it is very late or the device clock is wrong.
    """
    data = DataFolder(spark, data_dir)
    pings = curation.pings_table(spark, data.output("pings"))
    curation.curate_pings(data.topic("gps"), pings, data.drain())
    return pings.read()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each order's current status.

    The latest status is chosen by event time, so a late message never overwrites a newer one.
    """
    data = DataFolder(spark, data_dir)
    order_state = latest.order_state_table(spark, data.output("order_state"))
    latest.track_order_state(data.topic("status"), order_state, data.drain())
    return order_state.read()


def stream_courier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each courier's last known position.

    Uses the latest valid ping by event time. ``last_heard`` uses the broker's publish time.
    """
    data = DataFolder(spark, data_dir)
    positions = latest.courier_positions_table(spark, data.output("courier_positions"))
    latest.track_courier_positions(data.topic("gps"), positions, data.drain())
    return positions.read()


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per status in 15-minute event-time windows.

    Only timely messages are counted, and redeliveries are deduplicated.
    """
    data = DataFolder(spark, data_dir)
    counts = windows.status_counts_table(spark, data.output("status_counts"))
    windows.count_statuses(data.topic("status"), counts, data.drain())
    return counts.read()


def stream_active_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and distinct couriers per grid cell to show where fleet coverage is low.

    Cells are 0.1 degrees wide. Windows are 30 minutes long and slide every 10 minutes.
    """
    data = DataFolder(spark, data_dir)
    counts = windows.active_couriers_table(spark, data.output("active_couriers"))
    windows.count_active_couriers(data.topic("gps"), counts, data.drain())
    return counts.read()


def stream_courier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize GPS pings to track when each courier's device is online.

    A session ends after more than 10 minutes of inactivity. Open sessions are included.
    """
    data = DataFolder(spark, data_dir)
    table = sessions.sessions_table(spark, data.output("courier_sessions"))
    sessions.track_sessions(data.topic("gps"), table, data.drain())
    return sessions.read_sessions(table)


def stream_delivery_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery event to its courier's pings within two minutes of it.

    A delivery with no matching ping appears once with nulls and should be investigated.
    """
    data = DataFolder(spark, data_dir)
    table = Table(spark, data.output("delivery_proof"))
    proof.collect_delivery_proof(
        data.topic("status"), data.topic("gps"), table, data.drain()
    )
    return proof.read_delivery_proof(table)


def stream_overdue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each order not closed within 30 minutes of pickup.

    The alert stays active even if the order is closed after the deadline.
    """
    data = DataFolder(spark, data_dir)
    alerts = overdue.alerts_table(spark, data.output("overdue"))
    overdue.raise_alerts(data.topic("status"), alerts, data.drain())
    return overdue.read_alerts(alerts)


def stream_order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's location using its courier's pings between pickup and close.

    Returns the ping count and latest ping for each picked-up order, including open orders.
    """
    data = DataFolder(spark, data_dir)
    tracking = OrderTracking(spark, data.output("order_tracking"))
    tracking.follow(data.topic("status"), data.topic("gps"), data.drain())
    return tracking.read()


def _landed(data: DataFolder, topic: str) -> DataFrame:
    landing.land_messages(data.topic(topic), topic, data.lake, data.drain())
    return data.lake.landing(topic).read_all()
