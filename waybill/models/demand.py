"""Forecast a week of daily orders per category.

A forecast is the category's recent share of all orders times the recent total for that weekday.
Categories with enough orders are adjusted towards their own weekly seasonality.
"""

import logging
from datetime import date, timedelta
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.sales import get_item_categories
from waybill.functions.numbers import total
from waybill.session import materialize

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.8
# Prior strength: at this many orders on a weekday, category and global seasonality weigh equally.
PRIOR_ORDERS = 1000


class ErrorMetrics(NamedTuple):
    """Total absolute errors of the forecast and the daily-mean baseline over the test week."""

    test_orders: int
    forecast: float
    baseline: float


def daily_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count ``orders`` per category and date, omitting combinations with no orders."""
    per_item = (
        orders.groupBy("item_id", F.to_date("order_ts").alias("order_date"))
        .count()
        .dropna()
    )
    per_category = per_item.join(get_item_categories(inventory), "item_id")
    return per_category.groupBy("category", "order_date").agg(
        F.sum("count").alias("orders")
    )


def forecast_week(daily: DataFrame, start: date) -> DataFrame:
    """Return each category's forecast and daily-mean baseline for seven days from ``start``.

    Only dates before ``start`` are used for fitting, and missing dates count as zero orders.
    """
    days_back = F.datediff(F.lit(start), "order_date")
    weight = F.pow(WEEKLY_DECAY, F.floor((days_back - 1) / DAYS_PER_WEEK))
    history = daily.filter(days_back > 0).withColumns(
        {
            "days_back": days_back,
            "day": F.pmod(-days_back, DAYS_PER_WEEK),
            "recent": daily.orders * weight,
        }
    )
    weekday_totals, history_days = _weekday_totals(history)
    weekday_means = _weekday_means(weekday_totals, history_days)

    day = F.col("day")
    past_orders = F.when(days_back > 0, F.col("orders"))
    categories = daily.groupBy("category").agg(
        (total(past_orders * weight) / (sum(weekday_totals) or 1)).alias("share"),
        (total(past_orders) / history_days).alias("baseline_orders"),
    )
    category_totals = history.groupBy("category", day).agg(F.sum("recent").alias("own"))
    expected = F.col("share") * F.lit(weekday_totals)[day]
    seasonal_factor = (F.coalesce("own", F.lit(0)) + PRIOR_ORDERS) / (
        expected + PRIOR_ORDERS
    )
    return (
        categories.withColumn("day", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .join(category_totals, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(start), day).alias("order_date"),
            (F.col("share") * F.lit(weekday_means)[day] * seasonal_factor).alias(
                "forecast_orders"
            ),
            "baseline_orders",
        )
    )


def _weekday_totals(history: DataFrame) -> tuple[list[float], int]:
    """Return decay-weighted order totals per forecast weekday, and the history length in days."""
    aggs = (
        total(F.when(F.col("day") == day, F.col("recent")))
        for day in range(DAYS_PER_WEEK)
    )
    *weekday_totals, history_days = history.agg(*aggs, F.max("days_back")).first()
    return weekday_totals, history_days or 1


def _weekday_means(weekday_totals: list[float], history_days: int) -> list[float]:
    """Convert decay-weighted totals to means, imputing unseen weekdays with the others' mean."""
    means = {}
    for day, orders in enumerate(weekday_totals):
        if weeks := (history_days + day) // DAYS_PER_WEEK:
            means[day] = orders / sum(WEEKLY_DECAY**week for week in range(weeks))
    return [means.get(day, fmean(means.values())) for day in range(DAYS_PER_WEEK)]


def backtest(daily: DataFrame) -> tuple[DataFrame, ErrorMetrics]:
    """Forecast the latest week from the preceding history and compare it with actual orders."""
    daily = materialize(daily)
    last_day = daily.agg(F.max("order_date")).first()[0] or date.today()
    forecast = forecast_week(daily, last_day - timedelta(days=DAYS_PER_WEEK - 1))
    joined = forecast.join(daily, ["category", "order_date"], "left")
    test_week = materialize(
        joined.withColumn("actual_orders", F.coalesce("orders", F.lit(0)))
    )
    actual = F.col("actual_orders")
    error_aggs = (
        total(F.abs(actual - F.col(c))) for c in ("forecast_orders", "baseline_orders")
    )
    errors = ErrorMetrics(*test_week.agg(total(actual), *error_aggs).first())
    log.info(
        "Of %d test orders the forecast misses %.1f, and the daily mean %.1f", *errors
    )
    return test_week.select("category", "order_date", actual, "forecast_orders"), errors
