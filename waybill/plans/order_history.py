"""Order upserts and change data capture (CDC) from successive full snapshots."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import column_named, union_by_name
from waybill.plans.cleaning import clean_orders
from waybill.sinks.tables import Table
from waybill.sources.landing import Landing, Snapshot

log = logging.getLogger(__name__)


def clean_snapshots(landing: Landing, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Clean each order snapshot independently, dropping rows with a null ``order_id``."""
    orders_df = landing.read_snapshots(snapshots).filter(F.col("order_id").isNotNull())
    return clean_orders(orders_df, within=["snapshot_no"])


def upsert_orders(landing: Landing, current: Table) -> None:
    """Upsert snapshots into the cumulative order table, one at a time."""
    snapshots = landing.snapshots()
    for snapshot in snapshots:
        upsert_snapshot(landing, snapshot, current)
    if not current.exists():
        current.replace(_with_tracking_columns(clean_snapshots(landing, snapshots), 0))


def upsert_snapshot(landing: Landing, snapshot: Snapshot, current: Table) -> None:
    """Upsert one snapshot into the order table, skipping it if already merged.

    Each order takes its values from the latest snapshot that contains it, and is soft-deleted
    while absent from the latest snapshot overall, so late-arriving snapshots also merge correctly.
    """
    merged_epochs = current.notes().get("merged_snapshots", [])
    if snapshot.epoch_s in merged_epochs:
        return
    orders_df = _with_tracking_columns(
        clean_snapshots(landing, [snapshot]), snapshot.epoch_s
    )
    updated_epochs = [*merged_epochs, snapshot.epoch_s]
    if merged_epochs:
        combined_df = union_by_name([orders_df, current.read()])
        excluded_cols = ("order_id", "first_seen", "last_seen", "is_deleted")
        values = F.struct(
            *(column_named(c) for c in combined_df.columns if c not in excluded_cols)
        )
        is_deleted = F.unix_seconds("last_seen") < max(updated_epochs)
        orders_df = (
            combined_df.groupBy("order_id")
            .agg(
                F.max_by(values, "last_seen").alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("order_id", "latest.*", "first_seen", "last_seen")
            .withColumn("is_deleted", is_deleted)
        )
    order_count = current.replace(orders_df, merged_snapshots=updated_epochs)
    log.info(
        "Merged %s; %s now holds %d orders", snapshot.file_name, current, order_count
    )


def _with_tracking_columns(orders: DataFrame, epoch_s: int) -> DataFrame:
    snapshot_ts = F.timestamp_seconds(F.lit(epoch_s))
    columns = {
        "first_seen": snapshot_ts,
        "last_seen": snapshot_ts,
        "is_deleted": F.lit(False),
    }
    return orders.drop("snapshot_no").withColumns(columns)


def order_changes(landing: Landing) -> DataFrame:
    """Build a change feed of orders inserted, updated or deleted between consecutive snapshots.

    Snapshots are compared after cleaning, so status spelling variants and duplicate rows do not
    count as changes.
    """
    snapshots = landing.snapshots()
    calendar = SnapshotCalendar([snapshot.epoch_s for snapshot in snapshots])
    orders_df = clean_snapshots(landing, snapshots)
    snapshot_no = F.col("snapshot_no")
    curr = F.col("now")
    prev = F.col("before")
    # An order has at most one row per snapshot, so the snapshot count bounds each window partition.
    window = Window.partitionBy("order_id").orderBy(snapshot_no)
    values = F.struct(
        *map(column_named, orders_df.drop("snapshot_no", "order_id").columns)
    )
    lagged_df = orders_df.select(
        "order_id", snapshot_no, values.alias("now")
    ).withColumns(
        {
            "before": F.when(
                F.lag(snapshot_no).over(window) == snapshot_no - 1,
                F.lag(curr).over(window),
            ),
            "next_no": F.lead(snapshot_no, default=calendar.last_number + 1).over(
                window
            ),
        }
    )

    def build_change(change_snapshot_no: Column, old: Column, new: Column) -> Column:
        return F.struct(
            change_snapshot_no.alias("at"), old.alias("old"), new.alias("new")
        )

    changes = F.array(
        F.when(
            (snapshot_no > 1) & ~curr.eqNullSafe(prev),
            build_change(snapshot_no, prev, curr),
        ),
        F.when(
            F.col("next_no") > snapshot_no + 1,
            build_change(snapshot_no + 1, curr, F.lit(None)),
        ),
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    return lagged_df.select("order_id", F.inline(F.array_compact(changes))).select(
        calendar.time_of(F.col("at")).alias("snapshot_time"),
        "order_id",
        change_type.alias("change_type"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("old.total_order_value").alias("old_value"),
        F.col("new.total_order_value").alias("new_value"),
    )
