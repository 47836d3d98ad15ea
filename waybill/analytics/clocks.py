"""Estimate each device's clock offset relative to the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import strict_time
from waybill.operators.rows import with_columns_evaluated_once
from waybill.operators.skew import lookup_join
from waybill.operators.timelines import BLOCK, with_running
from waybill.session import materialize

DEVICE_DAY_KEYS = ["courier_id", "day"]
# An offset is reliable if at least MIN_AGREEING of a device's messages that day, and more than
# half of them, are within AGREE_WITHIN_S seconds of the median.
MIN_AGREEING, AGREE_WITHIN_S = 5, 5

_SECOND_US, _BLOCK_US = 1_000_000, 10_000


def estimate_clock_offsets(messages: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped messages with ``offset_s`` and ``corrected_time``.

    The offset is the median of event time minus publish time per device and day, rounded up to
    allow for transmission latency. A burst of delayed messages has no consistent offset, so none
    is applied.
    """
    timestamped = with_columns_evaluated_once(
        messages, event_time=strict_time(F.col("ts"))
    )
    columns = ["topic", "message_id", "courier_id", "publish_time", "event_time"]
    offset_us = F.unix_micros("event_time") - F.unix_micros("publish_time")
    timestamped = materialize(
        timestamped.select(*columns).dropna().distinct()
    ).withColumns({"day": F.to_date("publish_time"), "lead": offset_us})
    inlier_count = F.count_if(
        F.abs(F.col("lead") - F.col("median")) <= AGREE_WITHIN_S * _SECOND_US
    )
    is_reliable = (inlier_count >= MIN_AGREEING) & (2 * inlier_count > F.count("*"))
    rounded_offset_s = F.ceil(F.max("median").cast("decimal(20,0)") / _SECOND_US).cast(
        "long"
    )
    offsets = (
        lookup_join(timestamped, _median_clock_offsets(timestamped), DEVICE_DAY_KEYS)
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(F.when(is_reliable, rounded_offset_s).alias("offset_s"))
    )
    corrected_time = F.timestamp_seconds(
        F.unix_seconds("event_time") - F.coalesce("offset_s", F.lit(0))
    )
    return lookup_join(timestamped, offsets, DEVICE_DAY_KEYS).select(
        *columns,
        "offset_s",
        F.least(corrected_time, "publish_time").alias("corrected_time"),
    )


def _median_clock_offsets(messages: DataFrame) -> DataFrame:
    """Return the exact upper ``median`` per device and day, ranking in narrow offset buckets."""
    bucketed = messages.select(
        *DEVICE_DAY_KEYS, "lead", F.floor(F.col("lead") / _BLOCK_US).alias(BLOCK)
    )
    ranked = with_running(bucketed, DEVICE_DAY_KEYS, ["lead"], sums={"rank": F.lit(1)})
    return (
        lookup_join(ranked, messages.groupBy(*DEVICE_DAY_KEYS).count(), DEVICE_DAY_KEYS)
        .filter("rank = count DIV 2 + 1")
        .select(*DEVICE_DAY_KEYS, F.col("lead").alias("median"))
    )
