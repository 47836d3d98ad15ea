"""Curation jobs that build the four curated tables from landed files.

Each job reads the latest landed file. Event files are incremental rather than full snapshots, so
the event jobs accept ``all_files=True`` to rebuild the full history.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from waybill.operators.rows import sort_balanced
from waybill.plans import cleaning
from waybill.session import observe_row_count, run_concurrently
from waybill.sinks.curated import CuratedFolder
from waybill.sources.landing import Landing, LandingFactory

log = logging.getLogger(__name__)

REPORT_SCHEMA = "dataset string, input_file string, rows_loaded long, rows_written long, rows_without_time long"


class CurationResult(NamedTuple):
    """Metrics for a curation run. ``input_file`` is None if all files were read."""

    dataset: str
    input_file: str | None
    rows_loaded: int
    rows_written: int
    rows_without_time: int


def curate_orders(landing: Landing, target: CuratedFolder) -> CurationResult:
    """Overwrite the curated orders from the latest snapshot."""
    return _curate("orders", landing, False, cleaning.clean_orders, "order_ts", target)


def curate_inventory(landing: Landing, target: CuratedFolder) -> CurationResult:
    """Overwrite the curated inventory from the latest snapshot."""
    return _curate(
        "inventory", landing, False, cleaning.clean_inventory, "last_update", target
    )


def curate_status_events(
    landing: Landing,
    orders: CuratedFolder,
    target: CuratedFolder,
    all_files: bool = False,
) -> CurationResult:
    """Overwrite the order timelines with the events of curated orders, sorted by order and time."""

    def build_timelines(events: DataFrame) -> DataFrame:
        return sort_balanced(
            cleaning.clean_events(events, orders.read()), "order_id", "ts"
        )

    log.info("Validating against %s orders in %s", orders.row_count(), orders)
    return _curate("status", landing, all_files, build_timelines, "ts", target)


def curate_gps_events(
    landing: Landing,
    events: CuratedFolder,
    target: CuratedFolder,
    all_files: bool = False,
) -> CurationResult:
    """Overwrite the target with pings joined to curated events, sorted by courier and time."""

    def enrich_pings(pings: DataFrame) -> DataFrame:
        return cleaning.join_pings_with_events(
            cleaning.clean_pings(pings), events.read()
        )

    log.info("Enriching with %s status events in %s", events.row_count(), events)
    return _curate("gps", landing, all_files, enrich_pings, "event_time", target)


def curate_all(
    get_landing: LandingFactory,
    get_table: Callable[[str], CuratedFolder],
    all_event_files: bool = False,
) -> list[CurationResult]:
    """Curate all four datasets. ``get_table`` maps a dataset name to its output table.

    Orders, status events and pings run in dependency order, so a failure stops downstream jobs
    before they can read stale input. The inventory job runs concurrently and independently.
    """

    def run_delivery_jobs() -> list[CurationResult]:
        orders = get_table("orders")
        events = get_table("status")
        pings = get_table("gps")
        return [
            curate_orders(get_landing("orders"), orders),
            curate_status_events(
                get_landing("status"), orders, events, all_event_files
            ),
            curate_gps_events(get_landing("gps"), events, pings, all_event_files),
        ]

    def run_inventory_job() -> CurationResult:
        return curate_inventory(get_landing("inventory"), get_table("inventory"))

    (orders, events, pings), inventory = run_concurrently(
        get_table("orders").spark, run_delivery_jobs, run_inventory_job
    )
    return [orders, inventory, events, pings]


def _curate(
    dataset: str,
    landing: Landing,
    all_files: bool,
    transform: Callable[[DataFrame], DataFrame],
    time_col: str,
    target: CuratedFolder,
) -> CurationResult:
    input_file = None if all_files else landing.newest()
    raw_df = landing.read(None if all_files else [input_file]).drop("file_name")
    raw_df, get_loaded_count = observe_row_count(raw_df)
    null_times = Observation()
    # Observe after any sort, otherwise its sampling pass would be counted too.
    clean_df = transform(raw_df).observe(
        null_times, F.count_if(F.isnull(time_col)).alias("rows")
    )
    rows_written = target.replace(clean_df)
    rows_loaded = get_loaded_count()
    log.info("Loaded %d %s rows from %s", rows_loaded, dataset, input_file or landing)
    log.info("Wrote %d %s rows to %s", rows_written, dataset, target)
    return CurationResult(
        dataset, input_file, rows_loaded, rows_written, null_times.get["rows"]
    )
