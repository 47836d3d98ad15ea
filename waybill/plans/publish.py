"""Serialize stored rows to wire-format messages for a ``TopicSink``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_values import json_object
from waybill.functions.times import wire_time
from waybill.plans.cleaning import timed_pings

COORDINATE_DECIMALS = 6


def ping_fields(pings: DataFrame) -> DataFrame:
    """Select the message fields of raw pings with valid coordinates and a parseable timestamp."""
    coordinates = (
        F.round(name, COORDINATE_DECIMALS).alias(name) for name in ("lat", "lon")
    )
    return timed_pings(pings).select(
        "courier_id", *coordinates, wire_time("event_time").alias("ts")
    )


def event_fields(events: DataFrame) -> DataFrame:
    """Select the message fields of cleaned status events."""
    return events.select(
        "order_id", "courier_id", "status", wire_time("ts").alias("ts")
    )


def to_json_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``payload`` column."""
    return df.select(json_object(*df.columns).alias("payload"))
