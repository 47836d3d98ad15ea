"""Inventory reports that compare stock with demand.

``levels`` is the output of ``plans.inventory_history.stock_levels``, ``current_levels`` is its
latest snapshot, and ``calendar`` holds all snapshot timestamps. Where possible, both sides are
aggregated by item before joining, so best-selling items do not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numbers import total
from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import union_by_name
from waybill.operators.skew import lookup_join
from waybill.operators.timelines import with_balanced_blocks, with_running
from waybill.operators.totals import with_subtotals

DEMAND_DAYS = 7


def build_stock_alert_cube(inventory: DataFrame) -> DataFrame:
    """Aggregate listings, alerts and units by warehouse, by category, by both, and overall."""
    return with_subtotals(
        inventory,
        {
            "both": ["warehouse", "category"],
            "warehouse": ["warehouse"],
            "category": ["category"],
        },
        F.count("*").alias("listings"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_if("stock_alert_flag").alias("alerts"),
        total("stock_level").alias("units"),
    )


def aggregate_item_stock(levels: DataFrame) -> DataFrame:
    """Sum ``on_hand`` units per snapshot and item, treating negative warehouse stock as zero."""
    on_hand = F.sum(F.greatest("stock_level", F.lit(0))).alias("on_hand")
    return levels.groupBy("snapshot_no", "item_id").agg(on_hand)


def compute_stock_cover_days(
    orders: DataFrame, current_levels: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Compute each item's days of cover from demand in the week before the latest snapshot."""
    snapshot_ts = calendar.time_of(F.lit(calendar.last_number))
    order_ts = F.col("order_ts")
    lookback_start = F.timestamp_add("day", F.lit(-DEMAND_DAYS), snapshot_ts)
    demand = (
        orders.filter((order_ts > lookback_start) & (order_ts <= snapshot_ts))
        .filter((F.col("status") != "cancelled") & (F.col("quantity") > 0))
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units_7d"))
    )
    return (
        aggregate_item_stock(current_levels)
        .drop("snapshot_no")
        .join(demand, "item_id", "left")
        .withColumn("cover_days", DEMAND_DAYS * F.col("on_hand") / F.col("units_7d"))
        .fillna({"units_7d": 0})
    )


def allocate_pending_orders(orders: DataFrame, current_levels: DataFrame) -> DataFrame:
    """Allocate each item's current stock to its pending orders in FIFO order."""
    quantity = F.col("quantity")
    sort_keys = ["is_untimed", "order_ts", "order_id"]
    pending = (
        orders.filter((F.col("status") == "pending") & (quantity > 0))
        .dropna(subset=["order_id", "item_id"])
        .withColumn("is_untimed", F.isnull("order_ts"))
        .select("item_id", quantity, *sort_keys)
    )
    pending_with_blocks = with_balanced_blocks(pending, ["item_id", *sort_keys])
    remaining_stock = F.coalesce("on_hand", F.lit(0)) - (F.col("wanted") - quantity)
    allocated = F.greatest(F.least(quantity, remaining_stock), F.lit(0)).cast("int")
    return (
        with_running(
            pending_with_blocks, ["item_id"], sort_keys, sums={"wanted": quantity}
        )
        .transform(lookup_join, aggregate_item_stock(current_levels), "item_id", "left")
        .select("order_id", "item_id", quantity, allocated.alias("allocated"))
        .withColumn("backordered", quantity - F.col("allocated"))
    )


def plan_stock_transfers(current_levels: DataFrame) -> DataFrame:
    """Plan transfers that replenish out-of-stock warehouses to each item's mean stock level.

    Warehouses above the mean supply the stock, largest surplus first. Running sums map surpluses
    and deficits to intervals of units, and each overlap becomes a transfer. This avoids a cross
    join of warehouses.
    """
    level = F.col("stock_level")
    units = F.col("units")
    is_surplus = F.col("is_offer")
    mean_stock = current_levels.groupBy("item_id").agg(
        F.expr("sum(greatest(stock_level, 0)) div count(*)").alias("mean")
    )
    imbalances = (
        lookup_join(current_levels, mean_stock, "item_id")
        .withColumn("is_offer", level > 0)
        .withColumn(
            "units", F.when(is_surplus, level - F.col("mean")).otherwise(F.col("mean"))
        )
        .filter(units > 0)
        .select("item_id", is_surplus, (-units).alias("turn"), "warehouse", units)
    )
    group_keys = ["item_id", "is_offer"]
    sort_keys = ["turn", "warehouse"]
    cumulative = with_running(
        with_balanced_blocks(imbalances, group_keys + sort_keys),
        group_keys,
        sort_keys,
        sums={"end": units},
    )
    interval = F.struct("end", (F.col("end") - units).alias("start"), "warehouse")
    boundaries = cumulative.groupBy("item_id", "end").agg(
        F.max(F.when(is_surplus, interval)).alias("offer"),
        F.max(F.when(~is_surplus, interval)).alias("need"),
    )
    covering_intervals = {"offer": F.col("offer"), "need": F.col("need")}
    boundaries = with_balanced_blocks(boundaries, ["item_id", "end"])
    return (
        with_running(boundaries, ["item_id"], ["end"], minima_ahead=covering_intervals)
        .dropna(subset=["offer", "need"])
        .select(
            "item_id",
            F.col("offer.warehouse").alias("from_warehouse"),
            F.col("need.warehouse").alias("to_warehouse"),
            (F.col("end") - F.greatest("offer.start", "need.start")).alias("units"),
        )
    )


def find_stockout_periods(
    orders: DataFrame, levels: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Find periods when an item was out of stock in all warehouses and count affected orders."""
    snapshot_no = F.col("snapshot_no")
    orders_per_period = orders.groupBy(
        calendar.number_at(F.col("order_ts")).alias("snapshot_no"), "item_id"
    ).count()
    # Gaps and islands: this difference is constant across consecutive snapshots.
    island_id = snapshot_no - F.row_number().over(
        Window.partitionBy("item_id").orderBy(snapshot_no)
    )
    return (
        aggregate_item_stock(levels)
        .filter(F.col("on_hand") == 0)
        .join(orders_per_period, ["snapshot_no", "item_id"], "left")
        .withColumn("spell", island_id)
        .groupBy("item_id", "spell")
        .agg(
            calendar.time_of(F.min(snapshot_no)).alias("started_at"),
            calendar.time_of(F.max(snapshot_no) + 1).alias("ended_at"),
            F.count("*").alias("snapshots"),
            total("count").alias("orders_hit"),
        )
        .drop("spell")
    )


def with_stock_at_order_time(
    orders: DataFrame, levels: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Join each order to its item's stock in the latest snapshot as of the order time."""
    return (
        orders.withColumn("snapshot_no", calendar.number_at(F.col("order_ts")))
        .transform(
            lookup_join,
            aggregate_item_stock(levels),
            ["snapshot_no", "item_id"],
            "left",
        )
        .withColumn("snapshot_time", calendar.time_of(F.col("snapshot_no")))
        .select(
            "order_id", "item_id", "quantity", "order_ts", "snapshot_time", "on_hand"
        )
        .withColumn("in_stock", F.col("on_hand") >= F.col("quantity"))
    )


def reconcile_with_pickups(
    levels: DataFrame,
    calendar: SnapshotCalendar,
    orders: DataFrame,
    milestones: DataFrame,
) -> DataFrame:
    """Reconcile opening and closing stock with units picked up, per item and snapshot period."""
    snapshot_no = F.col("snapshot_no")
    period = F.col("period")
    level = F.col("stock_level")
    # A period is numbered by its opening snapshot and includes its closing snapshot's timestamp.
    lookup_ts = F.col("picked_up_at") - F.expr("INTERVAL 1 MICROSECOND")
    pickups = (
        orders.filter((F.col("quantity") > 0) & F.col("item_id").isNotNull())
        .join(milestones, "order_id")
        .select("item_id", "quantity", calendar.number_at(lookup_ts).alias("period"))
    )
    return (
        union_by_name(
            [
                levels.withColumn(
                    "period", F.explode(F.array(snapshot_no - 1, snapshot_no))
                ),
                pickups,
            ]
        )
        .filter(period.between(1, calendar.last_number - 1))
        .groupBy(calendar.time_of(period + 1).alias("snapshot_time"), "item_id")
        .agg(
            F.sum(F.when(snapshot_no == period, level)).alias("opening"),
            F.sum(F.when(snapshot_no > period, level)).alias("closing"),
            total("quantity").alias("shipped"),
        )
        .withColumn(
            "unexplained", F.col("closing") - F.col("opening") + F.col("shipped")
        )
    )
