"""Stock history per item and warehouse, built from successive inventory snapshots.

Windows are partitioned by listing, so each partition has at most one row per snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import first_per_key, union_by_name
from waybill.plans.cleaning import clean_inventory
from waybill.sinks.tables import Table
from waybill.sources.landing import Landing, Snapshot

LISTING_KEY = ("item_id", "warehouse")


def stock_levels(landing: Landing, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the most recently updated cleaned row per snapshot, item and warehouse."""
    listings_df = clean_inventory(
        landing.read_snapshots(snapshots).dropna(subset=LISTING_KEY)
    )
    ordering = [
        F.desc_nulls_last("last_update"),
        F.desc("stock_level"),
        F.asc_nulls_last("category"),
    ]
    latest_df = first_per_key(listings_df, ["snapshot_no", *LISTING_KEY], ordering)
    return latest_df.select("snapshot_no", *LISTING_KEY, "category", "stock_level")


def positions_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=["snapshot_time"])


def load_stock_positions(landing: Landing, positions: Table) -> None:
    """Load each new snapshot's stock levels, with the change since the previous snapshot."""
    snapshots = landing.snapshots()
    num_loaded = _count_loaded_snapshots(positions, snapshots)
    if num_loaded == len(snapshots) and positions.exists():
        return
    calendar = SnapshotCalendar([snapshot.epoch_s for snapshot in snapshots])
    snapshot_no = F.col("snapshot_no")
    level = F.col("stock_level").cast("long")
    window = Window.partitionBy(*LISTING_KEY).orderBy(snapshot_no)
    delta = F.when(
        F.lag(snapshot_no).over(window) == snapshot_no - 1,
        level - F.lag(level).over(window),
    )
    positions_df = (
        stock_levels(landing, snapshots[max(num_loaded - 1, 0) :])
        .withColumn("stock_change", delta)
        .filter(snapshot_no > num_loaded)
        .select(calendar.time_of(snapshot_no).alias("snapshot_time"), "*")
        .drop("snapshot_no")
    )
    _write_history(positions, positions_df, snapshots, num_loaded)


def versions_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, keys=[*LISTING_KEY, "valid_from"])


def merge_stock_history(landing: Landing, versions: Table) -> None:
    """Merge new snapshots into the SCD Type 2 listing history.

    A version is closed when the stock level or category changes, or the listing is missing. Only
    versions opened or closed by the new snapshots are written.
    """
    snapshots = landing.snapshots()
    num_loaded = _count_loaded_snapshots(versions, snapshots)
    if num_loaded == len(snapshots) and versions.exists():
        return
    calendar = SnapshotCalendar([snapshot.epoch_s for snapshot in snapshots])
    snapshot_no = F.col("snapshot_no")
    tracked_values = F.struct("category", "stock_level")
    stock_df = stock_levels(landing, snapshots[num_loaded:])
    stock_df = stock_df.withColumn("valid_from", calendar.time_of(snapshot_no))
    if num_loaded:
        # Use the current versions as the baseline in place of the last merged snapshot.
        current_df = versions.read().filter("is_current").drop("valid_to", "is_current")
        stock_df = union_by_name(
            [stock_df, current_df.withColumn("snapshot_no", F.lit(num_loaded))]
        )

    window = Window.partitionBy(*LISTING_KEY).orderBy(snapshot_no)
    is_consecutive = F.lag(snapshot_no).over(window) == snapshot_no - 1
    is_unchanged = is_consecutive & (
        F.lag(tracked_values).over(window) == tracked_values
    )
    changed_df = (
        stock_df.withColumn(
            "valid_from", F.when(is_unchanged, None).otherwise(F.col("valid_from"))
        )
        .withColumn("valid_from", F.max("valid_from").over(window))
        .groupBy(*LISTING_KEY, "valid_from", "category", "stock_level")
        .agg(F.min(snapshot_no).alias("first_no"), F.max(snapshot_no).alias("last_no"))
        .withColumn("valid_to", calendar.time_of(F.col("last_no") + 1))
        .filter((F.col("first_no") > num_loaded) | F.col("valid_to").isNotNull())
        .select(*LISTING_KEY, "valid_from", "valid_to", "category", "stock_level")
        .withColumn("is_current", F.isnull("valid_to"))
    )
    _write_history(versions, changed_df, snapshots, num_loaded)


def _count_loaded_snapshots(table: Table, snapshots: Sequence[Snapshot]) -> int:
    """Count the leading snapshots already loaded, or return 0 to rebuild if one arrived late.

    Old snapshots may expire from the landing area, after which a rebuild is no longer possible.
    """
    loaded = table.notes().get("snapshots", [])
    available = [snapshot.epoch_s for snapshot in snapshots]
    covered = [epoch_s for epoch_s in available if loaded and epoch_s <= loaded[-1]]
    has_late_snapshot = not set(covered) <= set(loaded)
    required = loaded if has_late_snapshot else loaded[-1:]
    if not set(required) <= set(available):
        raise FileNotFoundError(
            f"Snapshots needed to update {table} have left the landing area"
        )
    return 0 if has_late_snapshot else len(covered)


def _write_history(
    table: Table, df: DataFrame, snapshots: Sequence[Snapshot], num_loaded: int
) -> None:
    loaded = {
        *table.notes().get("snapshots", []),
        *(snapshot.epoch_s for snapshot in snapshots),
    }
    write = table.add if num_loaded else table.replace
    write(df, snapshots=sorted(loaded))
