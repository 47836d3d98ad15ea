"""Buffering of status events that arrive before their order has been extracted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.snapshots import SnapshotCalendar
from waybill.functions.times import file_time
from waybill.operators.rows import union_by_name
from waybill.operators.skew import lookup_join
from waybill.plans.cleaning import normalise_events
from waybill.plans.order_history import clean_snapshots
from waybill.session import materialize
from waybill.sinks.ledger import iter_pending_loads
from waybill.sinks.tables import Table
from waybill.sources.landing import Landing, Snapshot

EVENT_COLUMNS = schemas.STATUS_EVENT.names

_HELD_SCHEMA = (
    "order_id long, courier_id string, status string, ts timestamp, landed_at timestamp"
)


class EarlyEvents:
    """Tracks admitted events (``history``), buffered events (``held``) and order IDs (``known``).

    All three tables keep the earliest timestamps per key, which makes every step idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        def build_table(
            name: str, keys: list[str], time_cols: list[str], schema: str
        ) -> Table:
            min_aggs = [F.min(column).alias(column) for column in time_cols]
            return Table(
                spark, f"{path}/{name}", keys=keys, merge=min_aggs, schema=schema
            )

        self.known = build_table(
            "known", ["order_id"], ["known_at"], "order_id long, known_at timestamp"
        )
        self.held = build_table("held", EVENT_COLUMNS, ["landed_at"], _HELD_SCHEMA)
        time_cols = ["landed_at", "known_at"]
        self.history = build_table(
            "history", EVENT_COLUMNS, time_cols, f"{_HELD_SCHEMA}, known_at timestamp"
        )

    def load(
        self, orders: Landing, status: Landing, until: datetime | None = None
    ) -> None:
        """Ingest new timestamped files, up to ``until`` if set, and admit known orders' events."""
        cutoff_s = until.timestamp() if until else float("inf")
        self._learn_orders(
            orders, [s for s in orders.snapshots() if s.epoch_s <= cutoff_s]
        )
        files_df = status.files().filter(
            F.unix_seconds(file_time("file_name")) <= cutoff_s
        )
        for file_names, load_no in iter_pending_loads(files_df, self.held):
            events_df = normalise_events(status.read(file_names)).dropna(
                subset="order_id"
            )
            landed_at = F.min(file_time("file_name")).alias("landed_at")
            self.held.add(
                events_df.groupBy(*EVENT_COLUMNS).agg(landed_at), load_no=load_no
            )

        pending_df = materialize(
            lookup_join(self.held.read(), self.known.read(), "order_id", "left")
        )
        self.history.add(pending_df.filter("known_at IS NOT NULL"))
        self.held.replace(pending_df.filter("known_at IS NULL").drop("known_at"))

    def read(self) -> DataFrame:
        """Return all events with their ``outcome``: ``direct``, ``released`` or ``held``."""
        landed_at = F.min("landed_at")
        known_at = F.min("known_at")
        outcome = F.when(known_at <= landed_at, "direct").when(
            known_at > landed_at, "released"
        )
        # Deduplicate, since a run that fails between its last two writes leaves events in both tables.
        return (
            union_by_name([self.held.read(), self.history.read()])
            .groupBy(*EVENT_COLUMNS)
            .agg(
                landed_at.alias("landed_at"),
                outcome.otherwise("held").alias("outcome"),
                F.when(known_at.isNotNull(), F.greatest(landed_at, known_at)).alias(
                    "admitted_at"
                ),
            )
        )

    def _learn_orders(self, orders: Landing, snapshots: list[Snapshot]) -> None:
        merged = self.known.notes().get("snapshots", [])
        if pending := [
            snapshot for snapshot in snapshots if snapshot.epoch_s not in merged
        ]:
            calendar = SnapshotCalendar([snapshot.epoch_s for snapshot in snapshots])
            known_at = calendar.time_of(F.min("snapshot_no")).alias("known_at")
            first_seen_df = (
                clean_snapshots(orders, pending).groupBy("order_id").agg(known_at)
            )
            self.known.add(
                first_seen_df, snapshots=merged + [s.epoch_s for s in pending]
            )
