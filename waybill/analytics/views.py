"""Cleaned views over the landed files, used as inputs to reports and models."""

from functools import cached_property

from pyspark.sql import DataFrame

from waybill.analytics import deliveries, timings, tracks
from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import with_exchange_reuse
from waybill.plans import cleaning, inventory_history
from waybill.session import materialize
from waybill.sources.landing import LandingFactory, Snapshot


class Views:
    """Lazy DataFrames over the latest order and inventory snapshots and all event files."""

    def __init__(self, landing_factory: LandingFactory):
        self._landings = landing_factory

    def with_stored_fixes(self) -> "Views":
        """Return views with the GPS fixes materialised, for jobs that read them multiple times."""
        views = Views(self._landings)
        views.fixes = materialize(tracks.extract_courier_fixes(self.raw_pings))
        return views

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self._landings("orders").read_newest()

    @cached_property
    def orders(self) -> DataFrame:
        # The note column is large and only the final tiebreaker; dropping it affects no others.
        return cleaning.clean_orders(self.raw_orders.drop("note"))

    @cached_property
    def inventory(self) -> DataFrame:
        return cleaning.clean_inventory(self._landings("inventory").read_newest())

    @cached_property
    def stock_levels(self) -> DataFrame:
        return inventory_history.stock_levels(
            self._landings("inventory"), self._stock_snapshots
        )

    @cached_property
    def current_stock_levels(self) -> DataFrame:
        latest = self._stock_snapshots[-1:]
        return inventory_history.stock_levels(self._landings("inventory"), latest)

    @cached_property
    def stock_calendar(self) -> SnapshotCalendar:
        return SnapshotCalendar(
            [snapshot.epoch_s for snapshot in self._stock_snapshots]
        )

    @cached_property
    def events(self) -> DataFrame:
        return cleaning.clean_events(self._landings("status").read_all(), self.orders)

    @cached_property
    def milestones(self) -> DataFrame:
        # Aggregate before the semi join so that it processes only one row per order.
        events = cleaning.normalise_events(self._landings("status").read_all())
        return timings.order_milestones(events).join(
            self.orders, "order_id", "left_semi"
        )

    @cached_property
    def raw_pings(self) -> DataFrame:
        return self._landings("gps").read_all()

    @cached_property
    def fixes(self) -> DataFrame:
        return with_exchange_reuse(tracks.extract_courier_fixes(self.raw_pings))

    @cached_property
    def steps(self) -> DataFrame:
        return tracks.build_shift_steps(self.fixes)

    @cached_property
    def routes(self) -> DataFrame:
        return deliveries.delivery_routes(self.milestones, self.steps)

    @cached_property
    def located_events(self) -> DataFrame:
        return deliveries.locate_status_events(self.events, self.fixes)

    @cached_property
    def _stock_snapshots(self) -> list[Snapshot]:
        return self._landings("inventory").snapshots()
