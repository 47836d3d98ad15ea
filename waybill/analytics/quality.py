"""Data quality reports on rows dropped or changed by cleaning and on cross-dataset mismatches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import geo, text, times
from waybill.functions.numbers import total
from waybill.operators.decoding import decode_valid_messages
from waybill.operators.rows import (
    column_named,
    union_with_label,
    with_columns_evaluated_once,
)
from waybill.operators.skew import lookup_join
from waybill.plans.cleaning import deduplicate_orders
from waybill.sources.landing import Landing


def _weighted_count_if(condition: Column) -> Column:
    """Count rows matching a condition, weighting each pre-aggregated row by its ``count``."""
    return total(F.when(condition, F.col("count")))


def _order_cleaning_outcomes(raw_orders: DataFrame) -> DataFrame:
    """Return each order id in a snapshot with a flag for whether cleaning keeps it."""
    is_kept = text.is_real_order("status").alias("is_kept")
    return deduplicate_orders(raw_orders).select("order_id", is_kept)


def find_duplicate_order_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Find duplicate orders in a snapshot and flag those where a test row supersedes a real one."""
    duplicates = (
        raw_orders.groupBy(*map(column_named, raw_orders.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy("order_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.bool_or(text.is_real_order("status")).alias("has_real_row"),
        )
        .filter(F.col("row_count") > 1)
    )
    outcomes = _order_cleaning_outcomes(raw_orders).withColumnRenamed(
        "order_id", "fate_of"
    )
    return duplicates.join(
        outcomes, F.col("order_id").eqNullSafe(F.col("fate_of"))
    ).select(
        "order_id",
        "row_count",
        "versions",
        (F.col("has_real_row") & ~F.col("is_kept")).alias("erased"),
    )


def find_orphan_status_events(
    raw_events: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Return events that fail validation against the order snapshot, with the rejection reason."""
    reason = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("is_kept"), "unknown_order")
        .when(~F.col("is_kept"), "dropped_order")
    )
    joined = lookup_join(
        raw_events, _order_cleaning_outcomes(raw_orders), "order_id", "left"
    )
    return joined.select(*raw_events.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def audit_status_vocabulary(raw_orders: DataFrame, raw_events: DataFrame) -> DataFrame:
    """List each status token in use and its mapped status, to identify unrecognised values."""
    mapped_to = (
        F.when(F.col("dataset") == "status", text.event_status("token"))
        .when(text.is_real_order("token"), text.order_status("token"))
        .otherwise("dropped")
    )
    statuses = {
        "orders": raw_orders.select("status"),
        "status": raw_events.select("status"),
    }
    return (
        union_with_label(statuses, "dataset")
        .groupBy("dataset", "status")
        .count()
        .withColumn("token", text.token("status"))
        .groupBy("dataset", "token")
        .agg(
            mapped_to.alias("mapped_to"),
            F.sum("count").alias("row_count"),
            F.count("status").alias("spellings"),
        )
    )


def find_order_status_mismatches(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Find orders whose closing status differs between the order table and courier events."""
    order_status = F.col("order_status")
    event_status = F.col("event_status")
    is_closed = order_status.isin(*schemas.CLOSING_STATUSES) | event_status.isin(
        *schemas.CLOSING_STATUSES
    )
    return (
        orders.dropna(subset="order_id")
        .join(milestones, "order_id", "left")
        .select(
            "order_id",
            F.col("status").alias("order_status"),
            F.col("last_status").alias("event_status"),
            F.col("last_ts").alias("event_ts"),
            "total_order_value",
        )
        .filter(is_closed & ~order_status.eqNullSafe(event_status))
    )


def summarise_gps_quality(raw_pings: DataFrame) -> DataFrame:
    """Count invalid and duplicate pings per courier to identify faulty devices."""
    lat, lon = F.col("lat"), F.col("lon")
    return (
        raw_pings.groupBy("courier_id", "lat", "lon", "ts")
        .count()
        .groupBy("courier_id")
        .agg(
            F.sum("count").alias("pings"),
            _weighted_count_if(~geo.valid_position(lat, lon).eqNullSafe(True)).alias(
                "bad_coordinates"
            ),
            _weighted_count_if((lat == 0) & (lon == 0)).alias("at_origin"),
            _weighted_count_if(times.strict_time(F.col("ts")).isNull()).alias(
                "bad_times"
            ),
            (F.sum("count") - F.count("*")).alias("repeats"),
        )
    )


def find_courier_id_variants(raw_pings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Find courier ids that differ from a more common id only in case or padding.

    Ids are matched exactly everywhere else, so these rows are not attributed to their courier.
    """
    courier_ids = {
        "gps": raw_pings.select("courier_id"),
        "status": raw_events.select("courier_id"),
    }
    id_counts = (
        union_with_label(courier_ids, "dataset")
        .dropna()
        .groupBy("courier_id")
        .agg(
            F.count_if(F.col("dataset") == "gps").alias("pings"),
            F.count_if(F.col("dataset") == "status").alias("events"),
        )
        .withColumn("token", text.token("courier_id"))
    )
    sort_key = F.struct(-F.col("pings") - F.col("events"), "courier_id")
    canonical_ids = id_counts.groupBy("token").agg(
        F.min_by("courier_id", sort_key).alias("usual_id")
    )
    variants = lookup_join(id_counts, canonical_ids, "token").filter(
        "courier_id != usual_id"
    )
    return variants.select("courier_id", "usual_id", "pings", "events")


def compute_daily_landing_delay(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute event-to-landing delay per dataset and day, to determine when a day is complete."""
    event_time = F.col("event_time")
    landed_at = F.col("landed_at")
    delay_s = times.seconds_between(event_time, landed_at)
    arrivals = {
        dataset: df.select("file_name", "ts") for dataset, df in datasets.items()
    }
    # Timestamps repeat many times within a file, so aggregate before parsing.
    parsed = with_columns_evaluated_once(
        union_with_label(arrivals, "dataset")
        .groupBy("dataset", "file_name", "ts")
        .count(),
        event_time=times.strict_time(F.col("ts")),
        landed_at=times.file_time("file_name"),
    )
    return (
        parsed.dropna(subset=["event_time", "landed_at"])
        .groupBy("dataset", F.to_date(event_time).alias("event_date"))
        .agg(
            F.sum("count").alias("row_count"),
            _weighted_count_if(F.to_date(landed_at) > F.to_date(event_time)).alias(
                "next_day_rows"
            ),
            _weighted_count_if(delay_s < 0).alias("early_rows"),
            (F.sum(delay_s.cast("double") * F.col("count")) / F.sum("count")).alias(
                "mean_delay_s"
            ),
            F.max(delay_s).alias("max_delay_s"),
        )
    )


def find_lost_gps_messages(messages: DataFrame, landing: Landing) -> DataFrame:
    """Find valid messages published by the latest file time but missing from all landed files."""
    latest_file_time_df = landing.files().agg(
        F.unix_seconds(F.max(times.file_time("file_name")))
    )
    cutoff_s = latest_file_time_df.first()[0]
    if cutoff_s is not None:
        messages = messages.filter(
            F.col("publish_time") <= F.timestamp_seconds(F.lit(cutoff_s))
        )
    published = decode_valid_messages(messages, schemas.PING)
    landed = landing.read().select("courier_id", "ts").distinct()
    join_conditions = [
        published[name].eqNullSafe(landed[name]) for name in landed.columns
    ]
    lost = published.join(landed, join_conditions, "left_anti")
    return lost.select("message_id", "publish_time", "courier_id", "ts").distinct()
