"""Command-line interface: ``python -m waybill <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics.views import Views
from waybill.catalog import QUERIES
from waybill.deployment import Deployment
from waybill.lake import Lake
from waybill.plans import (
    compaction,
    curate,
    extract,
    inventory_history,
    mart,
    order_history,
    publish,
    refresh,
    status_history,
)
from waybill.plans.early_events import EarlyEvents
from waybill.session import create_session
from waybill.sinks.tables import Table
from waybill.streaming import (
    curation,
    landing,
    latest,
    overdue,
    proof,
    sessions,
    windows,
)
from waybill.streaming.runs import DEFAULT_MAX_OUT_OF_ORDER_S, StreamRun
from waybill.streaming.tracking import OrderTracking


@dataclass(frozen=True)
class Invocation:
    """The deployment and command-line options passed to a job."""

    deployment: Deployment
    options: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return self.deployment.lake

    @property
    def run(self) -> StreamRun:
        options = self.options
        checkpoint = self.lake.folder("checkpoints", self.options.job)
        return StreamRun(
            checkpoint, options.seconds, options.interval, options.disorder
        )

    def source(self, name: str) -> DataFrame:
        return self.deployment.source(name)

    def table[T](
        self, name: str, open_table: Callable[[SparkSession, str], T] = Table
    ) -> T:
        return open_table(self.lake.spark, self.lake.folder("tables", name))


JOBS: dict[str, Callable[[Invocation], None]] = {}


def job(function: Callable[[Invocation], None]) -> Callable[[Invocation], None]:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def snapshot_orders(call: Invocation) -> None:
    """Land a snapshot of the order table."""
    extract.snapshot_orders(
        call.source("orders"), call.lake.folder("landing", "orders")
    )


@job
def snapshot_inventory(call: Invocation) -> None:
    """Land a snapshot of the inventory collection."""
    extract.snapshot_inventory(
        call.source("inventory"), call.lake.folder("landing", "inventory")
    )


@job
def land_status(call: Invocation) -> None:
    """Stream the status topic into timestamped CSV files."""
    landing.land_messages(call.source("status"), "status", call.lake, call.run)


@job
def land_gps(call: Invocation) -> None:
    """Stream the GPS topic into timestamped CSV files."""
    landing.land_messages(call.source("gps"), "gps", call.lake, call.run)


@job
def land_gps_briefly(call: Invocation) -> None:
    """Land the GPS topic for 30 seconds, writing a file every 10 seconds."""
    landing.land_gps_bounded(call.source("gps"), call.lake, call.run)


@job
def ingest_gps(call: Invocation) -> None:
    """Stream every GPS message into one CSV folder."""
    landing.ingest_gps_stream(
        call.source("gps"), call.lake.folder("tables", "gps_feed"), call.run
    )


@job
def ingest_status(call: Invocation) -> None:
    """Stream each status message into a table exactly once."""
    target = call.table("status_messages", landing.status_messages_table)
    quarantine = call.table("status_messages_rejected", landing.quarantine_table)
    landing.ingest_status_once(call.source("status"), target, quarantine, call.run)


@job
def curate_all(call: Invocation) -> None:
    """Rebuild the four curated tables from the landed files."""
    curate.curate_all(call.lake.landing, call.lake.curated, call.options.all_files)


@job
def refresh_all(call: Invocation) -> None:
    """Extract, land and curate all datasets."""
    sources = map(call.source, ("orders", "inventory", "status", "gps"))
    refresh.refresh_from_sources(call.lake, *sources)


@job
def upsert_orders(call: Invocation) -> None:
    """Upsert new order snapshots into the table of all known orders."""
    order_history.upsert_orders(
        call.lake.landing("orders"), call.table("current_orders")
    )


@job
def load_status_history(call: Invocation) -> None:
    """Merge new status files into the history table."""
    history = call.table("status_history", status_history.history_table)
    status_history.load_new_status_files(call.lake.landing("status"), history)


@job
def admit_status_events(call: Invocation) -> None:
    """Buffer new events for unknown orders, and release those whose order has arrived."""
    landings = map(call.lake.landing, ("orders", "status"))
    call.table("early_events", EarlyEvents).load(*landings)


@job
def load_mart(call: Invocation) -> None:
    """Rebuild the reporting mart."""
    mart.load_delivery_mart(
        Views(call.lake.landing), call.lake.folder("tables", "mart")
    )


@job
def load_stock_history(call: Invocation) -> None:
    """Merge new inventory snapshots into the stock positions and listing versions."""
    snapshots = call.lake.landing("inventory")
    positions = call.table("stock_positions", inventory_history.positions_table)
    versions = call.table("stock_history", inventory_history.versions_table)
    inventory_history.load_stock_positions(snapshots, positions)
    inventory_history.merge_stock_history(snapshots, versions)


@job
def compact_uploads(call: Invocation) -> None:
    """Compact the uploaded GPS files into one table partitioned by date."""
    pings = call.table("uploaded_pings", compaction.pings_by_date_table)
    compaction.compact_gps_files(call.source("uploads"), pings)


@job
def publish_gps(call: Invocation) -> None:
    """Replay the landed pings onto a topic."""
    fields = publish.ping_fields(call.lake.landing("gps").read_all())
    call.deployment.sink("gps").publish(publish.to_json_messages(fields))


@job
def publish_status(call: Invocation) -> None:
    """Publish the curated status events."""
    fields = publish.event_fields(call.lake.curated("status").read())
    call.deployment.sink("status").publish(publish.to_json_messages(fields))


@job
def live_events(call: Invocation) -> None:
    """Curate status messages as they arrive."""
    orders = call.lake.curated("orders")
    curation.curate_status(
        call.source("status"), orders, call.table("live_events"), call.run
    )


@job
def live_pings(call: Invocation) -> None:
    """Curate GPS messages as they arrive."""
    pings = call.table("live_pings", curation.pings_table)
    curation.curate_pings(call.source("gps"), pings, call.run)


@job
def live_order_state(call: Invocation) -> None:
    """Track each order's current status."""
    state = call.table("order_state", latest.order_state_table)
    latest.track_order_state(call.source("status"), state, call.run)


@job
def live_positions(call: Invocation) -> None:
    """Track each courier's last known position."""
    positions = call.table("courier_positions", latest.courier_positions_table)
    latest.track_courier_positions(call.source("gps"), positions, call.run)


@job
def live_status_counts(call: Invocation) -> None:
    """Maintain status counts per 15-minute window."""
    counts = call.table("status_counts", windows.status_counts_table)
    windows.count_statuses(call.source("status"), counts, call.run)


@job
def live_activity(call: Invocation) -> None:
    """Maintain active courier counts per area and 30-minute window."""
    counts = call.table("active_couriers", windows.active_couriers_table)
    windows.count_active_couriers(call.source("gps"), counts, call.run)


@job
def live_sessions(call: Invocation) -> None:
    """Track each device's online sessions."""
    table = call.table("courier_sessions", sessions.sessions_table)
    sessions.track_sessions(call.source("gps"), table, call.run)


@job
def live_proof(call: Invocation) -> None:
    """Match each reported delivery to its courier's pings as proof of delivery."""
    topics = call.source("status"), call.source("gps")
    proof.collect_delivery_proof(*topics, call.table("delivery_proof"), call.run)


@job
def live_overdue(call: Invocation) -> None:
    """Raise alerts for orders that are not closed in time."""
    alerts = call.table("overdue", overdue.alerts_table)
    overdue.raise_alerts(call.source("status"), alerts, call.run)


@job
def live_tracking(call: Invocation) -> None:
    """Track each order's current location."""
    topics = call.source("status"), call.source("gps")
    call.table("order_tracking", OrderTracking).follow(*topics, call.run)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and queries")

    run_parser = subparsers.add_parser("run", help="run a job on an installation")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--config", required=True, help="TOML file with the folders and sources"
    )
    run_parser.add_argument(
        "--seconds", type=float, help="stop a stream after this long; 0 drains it"
    )
    run_parser.add_argument(
        "--interval", type=float, help="seconds between a stream's batches"
    )
    run_parser.add_argument(
        "--disorder",
        type=int,
        default=DEFAULT_MAX_OUT_OF_ORDER_S,
        help="seconds by which a topic may be read out of publishing order",
    )
    run_parser.add_argument(
        "--all-files", action="store_true", help="curate every landed event file"
    )

    query_parser = subparsers.add_parser("query", help="run a query on a data folder")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of Parquet tables, or a lake's root"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, show a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    if options.command == "list":
        for command, registry in (("run", JOBS), ("query", QUERIES)):
            for name, function in registry.items():
                print(f"{command} {name}".ljust(34), function.__doc__.splitlines()[0])
    elif options.command == "run":
        deployment = Deployment.from_file(
            create_session(f"waybill {options.job}"), options.config
        )
        JOBS[options.job](Invocation(deployment, options))
    else:
        result = QUERIES[options.name](
            create_session(f"waybill {options.name}"), options.data
        )
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()
