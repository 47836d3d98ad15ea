"""Reporting star schema: order facts, a customer dimension and an SCD Type 2 item dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.analytics.views import Views
from waybill.files import literal_path
from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import create_small_table, union_by_name
from waybill.operators.skew import lookup_join
from waybill.session import materialize
from waybill.sinks.curated import replacing

# Key of each dimension's unknown member, used for orders with no customer or no matching item.
UNKNOWN_MEMBER = "unknown"


def load_delivery_mart(views: Views, path: str) -> None:
    """Replace the ``facts``, ``customers`` and ``items`` tables under ``path`` as a single unit.

    The mart is published only if its joined facts reconcile with the order count and total value.
    """
    orders_df = materialize(views.orders.dropna(subset="order_id")).withColumns(
        {
            "order_date": F.to_date("order_ts"),
            "customer_key": F.coalesce(
                F.col("customer_id").cast("string"), F.lit(UNKNOWN_MEMBER)
            ),
            "snapshot_no": views.stock_calendar.number_at(F.col("order_ts")),
        }
    )
    spark = orders_df.sparkSession
    snapshots_df = materialize(_item_snapshots(views.stock_levels))
    customers_df = (
        orders_df.dropna(subset="customer_id")
        .groupBy("customer_key", "customer_id")
        .agg(F.min("order_date").alias("customer_since"))
    )
    dimensions = {
        "customers": customers_df,
        "items": _item_validity_periods(snapshots_df, views.stock_calendar),
    }
    with replacing(spark, path) as staging:
        for name, dim_df in dimensions.items():
            unknown_df = create_small_table(
                spark, [[UNKNOWN_MEMBER]], f"{dim_df.columns[0]} string"
            )
            union_by_name([dim_df, unknown_df]).write.parquet(staging / name)
        _facts(orders_df, snapshots_df, views).write.parquet(staging / "facts")
        totals = F.count("*"), F.sum("total_order_value")
        actual, expected = (
            df.agg(*totals).first()
            for df in (read_mart(spark, staging.path), orders_df)
        )
        if actual != expected:
            raise ValueError(
                f"The mart has {tuple(actual)} orders and value, not {tuple(expected)}"
            )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table joined to its dimensions."""
    facts_df, customers_df, items_df = (
        spark.read.parquet(literal_path(f"{path}/{name}"))
        for name in ("facts", "customers", "items")
    )
    return (
        facts_df.join(customers_df.drop("customer_id"), "customer_key")
        .join(items_df.select("item_key", "category"), "item_key")
        .select(
            *(
                "order_id",
                "order_date",
                "customer_id",
                "customer_since",
                "item_id",
                "category",
            ),
            *(
                "status",
                "total_order_value",
                "courier_id",
                "wait_s",
                "delivery_s",
                "path_m",
            ),
        )
    )


def _item_snapshots(stock_levels: DataFrame) -> DataFrame:
    """Return one row per item and snapshot, with the surrogate key ``item_key``.

    A new key is assigned when the category changes or the item reappears after a gap.
    """
    snapshot_no = F.col("snapshot_no")
    category = F.col("category")
    window = Window.partitionBy("item_id").orderBy(snapshot_no)
    is_consecutive = F.lag(snapshot_no).over(window) == snapshot_no - 1
    is_unchanged = is_consecutive & F.lag(category).over(window).eqNullSafe(category)
    return (
        stock_levels.groupBy("item_id", snapshot_no)
        .agg(F.min(category).alias("category"))
        .withColumn("since_no", F.when(is_unchanged, None).otherwise(snapshot_no))
        .withColumn(
            "item_key", F.concat_ws("@", "item_id", F.max("since_no").over(window))
        )
        .drop("since_no")
    )


def _item_validity_periods(
    sightings: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    return sightings.groupBy("item_key", "item_id", "category").agg(
        calendar.time_of(F.min("snapshot_no")).alias("valid_from"),
        calendar.time_of(F.max("snapshot_no") + 1).alias("valid_to"),
    )


def _facts(orders: DataFrame, sightings: DataFrame, views: Views) -> DataFrame:
    wait_us = F.unix_micros("picked_up_at") - F.unix_micros("order_ts")
    return (
        lookup_join(orders, sightings, ["item_id", "snapshot_no"], "left")
        .join(views.milestones, "order_id", "left")
        .join(views.routes.select("order_id", "path_m"), "order_id", "left")
        .withColumn("wait_s", F.when(wait_us >= 0, F.floor(wait_us / 1_000_000)))
        .fillna({"item_key": UNKNOWN_MEMBER})
        .select(
            *(
                "order_id",
                "order_date",
                "customer_key",
                "customer_id",
                "item_key",
                "item_id",
            ),
            *(
                "status",
                "total_order_value",
                "courier_id",
                "wait_s",
                "delivery_s",
                "path_m",
            ),
        )
    )
