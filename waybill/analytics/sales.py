"""Aggregations of order counts and value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numbers import total
from waybill.operators.rows import top_per_key
from waybill.operators.totals import with_subtotals


def order_value_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and value by day and status, with daily and grand totals."""
    return with_subtotals(
        orders.withColumn("order_date", F.to_date("order_ts")),
        {"day_status": ["order_date", "status"], "day": ["order_date"]},
        F.count("*").alias("order_count"),
        F.count_if(F.isnull("total_order_value")).alias("unvalued"),
        total("quantity").alias("units"),
        total("total_order_value").alias("order_value"),
    )


def build_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers, orders and value by the week of a customer's first order, and the weeks since."""
    customer_weeks = (
        orders.filter(F.col("status") != "cancelled")
        .dropna(subset=["customer_id", "order_ts"])
        .groupBy("customer_id", F.trunc("order_ts", "week").alias("week"))
        .agg(F.count("*").alias("orders"), total("total_order_value").alias("value"))
    )
    # Pre-aggregation avoids window skew: even a guest account has only one row per week.
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_since")
    return (
        customer_weeks.withColumn("cohort", first_week)
        .groupBy("cohort", weeks_since)
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("order_count"),
            F.sum("value").alias("order_value"),
        )
    )


def get_item_categories(inventory: DataFrame) -> DataFrame:
    """Return one category per item, taking the minimum when its inventory records conflict."""
    item_categories = inventory.select("item_id", "category").dropna()
    return item_categories.groupBy("item_id").agg(F.min("category").alias("category"))


def get_top_items_by_category(
    orders: DataFrame, inventory: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` items by delivered value per category, including the null category."""
    item_sales = (
        orders.filter(F.col("status") == "delivered")
        .dropna(subset=["item_id", "total_order_value"])
        .groupBy("item_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_order_value").alias("order_value"),
        )
        .join(get_item_categories(inventory), "item_id", "left")
    )
    top_items = top_per_key(
        item_sales, ["category"], [F.desc("order_value"), "item_id"], top_n, "item_rank"
    )
    return top_items.select(
        "category", "item_rank", "item_id", "order_count", "order_value"
    )
