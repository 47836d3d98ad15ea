"""Cleaning rules for each dataset, as DataFrame transformations.

All except order deduplication support streaming, so batch and streaming jobs share the same rules.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import geo, numbers, text, times
from waybill.operators.rows import (
    first_per_key,
    column_named,
    sort_balanced,
    with_columns_evaluated_once,
)
from waybill.operators.skew import SaltPlan, lookup_join, count_rows_by_key
from waybill.session import materialize_with_metrics, task_count

MAX_BUNDLE_EVENTS = 128
EVENTS_PER_SALT = 100_000
PAIRS_PER_TASK = 1_000_000


def deduplicate_orders(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the latest row per ``order_id`` and ``within``, parsing ``order_ts`` as a timestamp.

    Ties are broken by the remaining columns in ascending order, so reruns are deterministic.
    """
    keys = [*within, "order_id"]
    ordered_cols = dict.fromkeys([*schemas.ORDER.names, *orders.columns])
    tiebreakers = [
        c for c in ordered_cols if c in orders.columns and c not in (*keys, "order_ts")
    ]
    ordering = [
        F.desc_nulls_last("order_ts"),
        *(column_named(c).asc_nulls_last() for c in tiebreakers),
    ]
    parsed_df = orders.withColumn(
        "order_ts", times.lenient_time(F.col("order_ts").cast("string"))
    )
    return first_per_key(parsed_df, keys, ordering)


def clean_orders(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate orders, drop test orders, normalize the status and add the order value.

    Other columns pass through. Deduplication runs first, so an order whose latest row is a test
    row is dropped entirely.
    """
    return (
        deduplicate_orders(orders, within)
        .filter(text.is_real_order("status"))
        .withColumns(
            {
                "status": text.order_status("status"),
                "total_order_value": numbers.order_value(
                    F.col("quantity"), F.col("price")
                ),
            }
        )
    )


def clean_inventory(listings: DataFrame) -> DataFrame:
    """Normalize names, fill null stock levels, flag stock alerts and format update times as ISO."""
    return listings.withColumns(
        {
            "name": text.title_case("name"),
            "category": text.title_case("category"),
            "stock_level": numbers.stock_on_hand(F.col("stock_level")),
            "last_update": times.day_first_to_iso("last_update"),
            "stock_alert_flag": numbers.stock_alert(F.col("stock_level")),
        }
    )


def normalise_events(events: DataFrame) -> DataFrame:
    """Normalize statuses and parse ``ts``. Events with an invalid ``ts`` are kept with a null."""
    cleaned_cols = {
        "status": text.event_status("status"),
        "ts": times.strict_time(F.col("ts")),
    }
    return with_columns_evaluated_once(events, **cleaned_cols).select(*events.columns)


def filter_known_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep rows whose ``order_id`` exists in the cleaned orders."""
    return lookup_join(rows, orders.select("order_id"), "order_id", "left_semi")


def clean_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep events that match a cleaned order and normalize them."""
    return normalise_events(filter_known_orders(events, orders))


def filter_valid_coordinates(pings: DataFrame) -> DataFrame:
    """Keep pings whose latitude and longitude are in range. (0, 0) is considered valid."""
    return pings.filter(geo.valid_position(F.col("lat"), F.col("lon")))


def clean_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with valid coordinates and parse ``ts`` into a nullable ``event_time``."""
    return (
        filter_valid_coordinates(pings)
        .withColumn("event_time", times.strict_time(F.col("ts")))
        .drop("ts")
    )


def timed_pings(pings: DataFrame) -> DataFrame:
    """Clean pings and drop those without a valid timestamp."""
    parsed_df = with_columns_evaluated_once(
        clean_pings(pings), event_time=F.col("event_time")
    )
    return parsed_df.dropna(subset="event_time")


def usable_pings(pings: DataFrame) -> DataFrame:
    """Return cleaned pings with a valid timestamp and a non-null ``courier_id``."""
    return timed_pings(pings.filter(F.col("courier_id").isNotNull()))


def join_pings_with_events(pings: DataFrame, events: DataFrame) -> DataFrame:
    """Left join cleaned pings to cleaned events on ``courier_id``.

    The output has pings times events rows per courier, sorted by courier and ping time. The join
    key is salted in proportion to that product. To keep the sort small, events are bundled into
    arrays and exploded afterwards. Bundle size is capped at twice the average events per ping to
    balance the explode across tasks. The task count scales with the output row count.
    """
    events = events.dropna(subset="courier_id")
    num_tasks = task_count(pings.sparkSession)
    pairs_per_key = F.col("pings") * F.greatest("events", F.lit(1))
    counts_df, ping_count, pair_count = materialize_with_metrics(
        count_rows_by_key("courier_id", pings=pings, events=events),
        numbers.total("pings"),
        numbers.total(pairs_per_key),
    )
    num_tasks = max(num_tasks, math.ceil(pair_count / PAIRS_PER_TASK))
    bundle_size = min(max(2 * pair_count // max(ping_count, 1), 1), MAX_BUNDLE_EVENTS)
    bundles_df = SaltPlan(
        counts_df, "courier_id", EVENTS_PER_SALT, F.col("events")
    ).bundle(events, bundle_size)
    salt_plan = SaltPlan(
        counts_df, "courier_id", pair_count // (4 * num_tasks) + 1, pairs_per_key
    )
    joined_df = salt_plan.join(pings, bundles_df, "left")
    sorted_df = sort_balanced(
        joined_df, "courier_id", "event_time", "bundle_id", tasks=num_tasks
    )
    return sorted_df.select("*", F.inline_outer("bundle")).drop("bundle_id", "bundle")
