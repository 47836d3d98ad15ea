"""Report queries that run against a ``DataFolder``."""

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas
from waybill.analytics import (
    clocks,
    deliveries,
    file_audits,
    fleet,
    map_cells,
    quality,
    reachability,
    rounds,
    sales,
    sketches,
    stock,
    thinning,
    timings,
    tracks,
    utilisation,
)
from waybill.data_folder import DataFolder
from waybill.operators.decoding import decode_valid_messages
from waybill.operators.rows import union_with_label
from waybill.plans.cleaning import clean_pings
from waybill.sinks.tables import Table
from waybill.sources.uploads import parse_uploads


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its timestamp and row count, and flag the one curation reads.

    ``snapshot_no`` is the file's position in the sequence processed by the history jobs. It is null
    for files with no timestamp and for additional files with the same timestamp.
    """
    data = DataFolder(spark, data_dir)
    landing_dfs = {
        dataset: data.landing(dataset).read() for dataset in schemas.DATASETS
    }
    return file_audits.build_landing_manifest(landing_dfs)


def newest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest CSV file in each upload folder without reading file contents.

    Files are ordered by the timestamp in the file name, with ties broken by the smallest path.
    """
    return file_audits.get_latest_file_per_folder(
        DataFolder(spark, data_dir).table("csv_files")
    )


def read_inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the depots' inventory files into the declared schema, tolerating header differences.

    Missing columns and unparseable numbers become null and never cause a record to be dropped.
    """
    uploads = DataFolder(spark, data_dir).table("csv_files")
    return parse_uploads(uploads, "inventory", schemas.INVENTORY)


def infer_order_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded order file to detect schema drift.

    Order files have no declared schema, so one non-numeric value turns a numeric column into text.
    """
    return file_audits.infer_column_types(
        DataFolder(spark, data_dir).table("csv_files"), "orders"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded files whose header differs from the declared schema.

    Returns one row per dataset and header. Unless the header is ``safe_by_position``, reading by
    position would put values in the wrong columns.
    """
    return file_audits.detect_header_drift(
        DataFolder(spark, data_dir).table("csv_files")
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of the JSON documents and messages.

    Returns one row per dataset, top-level field and JSON type, exposing new fields and upstream
    type changes.
    """
    data = DataFolder(spark, data_dir)
    return file_audits.profile_json_fields(
        {
            "inventory": data.table("inventory_docs").withColumnRenamed(
                "doc", "payload"
            ),
            "status": data.table("status_messages"),
            "gps": data.table("gps_messages"),
        }
    )


def lost_gps_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the GPS topic with the landed files to find valid messages that were never stored.

    A message counts as stored if any landed row matches its courier and raw timestamp.
    """
    data = DataFolder(spark, data_dir)
    return quality.find_lost_gps_messages(
        data.table("gps_messages"), data.landing("gps")
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in the latest snapshot.

    ``versions`` counts each order's distinct rows. ``erased`` flags a real order that curation
    drops because the row retained by deduplication is a test record or has no status.
    """
    return quality.find_duplicate_order_conflicts(
        DataFolder(spark, data_dir).views.raw_orders
    )


def orphan_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the status events rejected by order validation, so none is lost silently.

    ``reason`` is no_order_id, dropped_order (curation removed the order) or unknown_order.
    """
    data = DataFolder(spark, data_dir)
    events = data.landing("status").read()
    orders = data.views.raw_orders.drop("note")
    orphan_table = Table(spark, data.output("orphan_status_events"))
    orphan_table.replace(quality.find_orphan_status_events(events, orders))
    return orphan_table.read()


def status_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw status values in use and the normalised status each maps to.

    A frequent value that maps to unknown is missing from the vocabularies in ``schemas``.
    """
    data = DataFolder(spark, data_dir)
    orders = data.landing("orders").read()
    events = data.landing("status").read()
    return quality.audit_status_vocabulary(orders, events)


def order_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose terminal status differs between the order table and courier events.

    At least one source has delivered or cancelled, and the other has a different or missing status.
    """
    views = DataFolder(spark, data_dir).views
    return quality.find_order_status_mismatches(views.orders, views.milestones)


def gps_quality_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each courier's invalid and duplicate pings to identify faulty devices.

    Checks for out-of-range coordinates, (0, 0) positions, unparseable timestamps and duplicates.
    """
    return quality.summarise_gps_quality(DataFolder(spark, data_dir).views.raw_pings)


def courier_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelled courier IDs and the pings and events they leave unmatched."""
    data = DataFolder(spark, data_dir)
    return quality.find_courier_id_variants(
        data.views.raw_pings, data.landing("status").read()
    )


def landing_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency to determine when a day is complete enough to curate.

    Delay is the file timestamp minus the event time; a negative value means a clock ran ahead.
    """
    data = DataFolder(spark, data_dir)
    landing_dfs = {
        dataset: data.landing(dataset).read() for dataset in ("status", "gps")
    }
    return quality.compute_daily_landing_delay(landing_dfs)


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, units and value by day and status, with daily and grand totals.

    ``unvalued`` counts the orders excluded from the value because price or quantity is missing.
    """
    return sales.order_value_rollup(DataFolder(spark, data_dir).views.orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for each weekly cohort of new customers.

    Cancelled orders are excluded.
    """
    return sales.build_customer_cohorts(DataFolder(spark, data_dir).views.orders)


def top_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten items by delivered value in each category.

    Items with no inventory category are ranked together under null.
    """
    views = DataFolder(spark, data_dir).views
    return sales.get_top_items_by_category(views.orders, views.inventory)


def stock_alert_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stock and out-of-stock alerts by warehouse, by category, by both and overall."""
    return stock.build_stock_alert_cube(DataFolder(spark, data_dir).views.inventory)


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's days of stock cover to guide reordering.

    Demand is the units in non-cancelled orders during the week up to the latest inventory snapshot.
    """
    views = DataFolder(spark, data_dir).views
    return stock.compute_stock_cover_days(
        views.orders, views.current_stock_levels, views.stock_calendar
    )


def allocate_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate current stock to pending orders and report back-ordered quantities.

    Orders are allocated in FIFO order and may be partially filled.
    """
    views = DataFolder(spark, data_dir).views
    return stock.allocate_pending_orders(views.orders, views.current_stock_levels)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of existing stock to resolve out-of-stock alerts."""
    return stock.plan_stock_transfers(
        DataFolder(spark, data_dir).views.current_stock_levels
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when an item was out of stock in every warehouse, and the orders affected.

    A period ends at the next snapshot in which the item is in stock or no longer listed.
    """
    views = DataFolder(spark, data_dir).views
    return stock.find_stockout_periods(
        views.orders, views.stock_levels, views.stock_calendar
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its item's last known stock level as of the order time.

    Later snapshots are never used, so the result can serve as training data without leakage.
    """
    views = DataFolder(spark, data_dir).views
    return stock.with_stock_at_order_time(
        views.orders, views.stock_levels, views.stock_calendar
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's events into one row, as input to the delivery reports.

    Each row has the first timestamp of each status, the pickup courier, the latest status and the
    seconds from pickup to delivery.
    """
    return DataFolder(spark, data_dir).views.milestones


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions to expose skipped statuses and backward transitions.

    An order's first event counts as a transition from null.
    """
    return timings.aggregate_status_transitions(
        DataFolder(spark, data_dir).views.events
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of the time from pickup to delivery, by hour of pickup.

    Percentiles are observed durations, with no interpolation or outlier removal.
    """
    return timings.compute_delivery_time_percentiles(
        DataFolder(spark, data_dir).views.milestones
    )


def deliveries_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fleet load by counting active deliveries and couriers at 15-minute intervals.

    An order is active from pickup until its first terminal status; orders with none are excluded.
    """
    return timings.count_active_deliveries(DataFolder(spark, data_dir).views.milestones)


def pings_with_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid ping to its courier's latest status event, with no lookback limit.

    Returns exactly one row per ping, showing what the courier was doing at the time.
    """
    views = DataFolder(spark, data_dir).views
    return deliveries.with_latest_status(clean_pings(views.raw_pings), views.events)


def locate_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each distinct status event using its courier's GPS fix nearest in time.

    The position is null if there is no fix within five minutes.
    """
    return DataFolder(spark, data_dir).views.located_events


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each delivery's route from its courier's track.

    ``path_m`` is the distance travelled over plausible steps, and ``direct_m`` is the straight-line
    distance between the endpoints. A large difference suggests a detour.
    """
    return DataFolder(spark, data_dir).views.routes


def delivery_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of deliveries on a 0.01-degree grid.

    Only routes with at least two fixes are included.
    """
    return deliveries.aggregate_delivery_flows(DataFolder(spark, data_dir).views.routes)


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics per courier: orders handled, value delivered, distance and time tracked.

    Each order is attributed to its pickup courier and pickup date, regardless of who closed it.
    """
    views = DataFolder(spark, data_dir).views
    return deliveries.courier_scorecard(views.milestones, views.orders, views.steps)


def nearest_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three other couriers nearest to each delivery's start, to assess dispatching.

    A courier qualifies if their latest fix at pickup is at most five minutes old and within 2 km.
    """
    views = DataFolder(spark, data_dir).views.with_stored_fixes()
    return deliveries.find_nearest_couriers(views.routes, views.fixes)


def courier_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean tracks from all landed pings, with one fix per courier per second.

    The step from the previous fix is ``plausible`` if it took at most ten minutes, at no more than
    40 m/s. Other reports sum distance over plausible steps only.
    """
    return tracks.courier_tracks(DataFolder(spark, data_dir).views.fixes)


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each courier's track into shifts, splitting on gaps longer than 30 minutes."""
    return tracks.courier_shifts(DataFolder(spark, data_dir).views.steps)


def courier_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect courier stops of at least five minutes, such as at a warehouse or delivery address."""
    return tracks.courier_stops(DataFolder(spark, data_dir).views.steps)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one-minute intervals so couriers can be compared at the same timestamps.

    Positions are not interpolated across signal gaps or GPS jumps.
    """
    return tracks.resample_tracks(DataFolder(spark, data_dir).views.steps)


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS spikes from the tracks.

    A fix is dropped if unreachable from the last retained fix, so a valid fix after a spike is kept.
    """
    return reachability.despike_tracks(DataFolder(spark, data_dir).views.fixes)


def split_shared_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each login's fixes into a separate track per device.

    A login shared by pooled devices appears to jump between towns, making most of its track unusable.
    """
    return reachability.split_shared_logins(DataFolder(spark, data_dir).views.fixes)


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each shift's track for storage and display, staying within 50 metres of every fix."""
    return thinning.simplify_tracks(DataFolder(spark, data_dir).views.steps)


def ping_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate courier presence and speed by hour of day on a 0.01-degree grid."""
    return fleet.build_ping_heatmap(DataFolder(spark, data_dir).views.steps)


def courier_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of couriers who met, for example in queues or at handovers.

    A contact is a pair of fixes, one per courier, at most 50 metres and 60 seconds apart.
    """
    return fleet.find_courier_encounters(DataFolder(spark, data_dir).views.fixes)


def handoff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group couriers connected by order handoffs, directly or transitively.

    Each group is identified by its smallest courier ID.
    """
    return fleet.find_handoff_groups(DataFolder(spark, data_dir).views.events)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent busy grid cells into hotspots, such as warehouse yards and main roads.

    Cells are 0.001 degrees wide and count as busy with at least five fixes. Each region is
    identified by its minimum cell.
    """
    return map_cells.find_hotspot_regions(DataFolder(spark, data_dir).views.fixes)


def waiting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites where couriers wait, and the dwell time at each.

    A site is a set of adjacent 0.001-degree cells with at least five stops each.
    """
    return map_cells.find_waiting_sites(
        tracks.courier_stops(DataFolder(spark, data_dir).views.steps)
    )


def cell_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by traffic centrality to help choose waiting points and sites."""
    return map_cells.rank_cells_by_traffic(DataFolder(spark, data_dir).views.steps)


def travel_time_from_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map service coverage as the shortest observed travel time from any pickup point to each cell.

    Cells are 0.002 degrees wide; those unreachable through observed moves are omitted.
    """
    views = DataFolder(spark, data_dir).views.with_stored_fixes()
    return map_cells.compute_travel_time_from_pickups(views.steps, views.located_events)


def approx_active_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active couriers per day, per week and overall.

    One small sketch is stored per day. Longer periods merge these without rereading the pings.
    """
    data = DataFolder(spark, data_dir)
    sketch_table = Table(spark, data.output("courier_sketches"), keys=["day"])
    sketch_table.add(sketches.build_daily_courier_sketches(data.views.raw_pings))
    return sketches.active_couriers(sketch_table.read())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of riding speed for each hour of the day."""
    return sketches.estimate_speed_quantiles(DataFolder(spark, data_dir).views.steps)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courier IDs that send more than 0.1% of all pings, such as shared logins."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).views.raw_pings)


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's daily clock offset and correct its message timestamps.

    Covers the status, GPS and hired-tracker topics. Corrected times never exceed the publish time.
    """
    data = DataFolder(spark, data_dir)
    topic_schemas = {
        "status": schemas.STATUS_EVENT,
        "gps": schemas.PING,
        "tracker": schemas.PING,
    }
    valid_messages = {
        t: decode_valid_messages(data.table(f"{t}_messages"), s)
        for t, s in topic_schemas.items()
    }
    return clocks.estimate_clock_offsets(union_with_label(valid_messages, "topic"))


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shift's time and distance by orders on board, to measure unloaded travel.

    An order is on board from pickup until delivery or cancellation; other orders are excluded.
    """
    views = DataFolder(spark, data_dir).views
    return utilisation.compute_courier_utilisation(views.milestones, views.steps)


def plan_delivery_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's deliveries to the fewest rounds, to show how many shifts are needed.

    One delivery may follow another if its pickup is reachable in time and at most 30 minutes later.
    """
    return rounds.plan_delivery_rounds(DataFolder(spark, data_dir).views.routes)


def reconcile_stock_with_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each item's stock movement between snapshots with the units picked up.

    ``unexplained`` is positive for unrecorded receipts and negative for losses.
    """
    views = DataFolder(spark, data_dir).views
    return stock.reconcile_with_pickups(
        views.stock_levels, views.stock_calendar, views.orders, views.milestones
    )
