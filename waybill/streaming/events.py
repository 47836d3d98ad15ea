"""Parsing and cleaning of status events and GPS pings, shared by the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.decoding import decode_valid_messages
from waybill.operators.skew import thin_copies
from waybill.plans import cleaning
from waybill.streaming.runs import StreamRun

# A message is timely if its event time is within this many seconds of its publish time.
MAX_CLOCK_SKEW_S = 3600


def get_watermark_delay_s(run: StreamRun) -> int:
    """Return how far a timely message's event time can lag that of an earlier one, in seconds."""
    return 2 * MAX_CLOCK_SKEW_S + run.disorder_s


def is_timely(time_column: str) -> Column:
    skew_us = F.abs(F.unix_micros(time_column) - F.unix_micros("publish_time"))
    return skew_us <= MAX_CLOCK_SKEW_S * 1_000_000


def parse_status_events(messages: DataFrame) -> DataFrame:
    """Return accepted status messages that have a parseable timestamp, with normalized statuses."""
    events = cleaning.normalise_events(
        decode_valid_messages(messages, schemas.STATUS_EVENT)
    )
    return events.dropna(subset="ts")


def pings(messages: DataFrame) -> DataFrame:
    """Return accepted GPS messages with a courier, valid coordinates and a parseable timestamp."""
    return cleaning.usable_pings(decode_valid_messages(messages, schemas.PING))


def deduplicate_timely_messages(
    df: DataFrame, time_column: str, run: StreamRun
) -> DataFrame:
    """Keep timely messages and deduplicate them under a watermark that bounds downstream state.

    Untimely messages are filtered out first, so one skewed clock cannot advance the watermark.
    """
    timely = thin_copies(df.filter(is_timely(time_column)))
    delay = f"{get_watermark_delay_s(run)} seconds"
    return timely.withWatermark(time_column, delay).dropDuplicates(
        ["message_id", time_column]
    )
