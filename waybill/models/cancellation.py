"""Predict the cancellation probability of orders."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.numbers import unit_price
from waybill.models.linear import LinearModel, is_test_order

log = logging.getLogger(__name__)


def examples(orders: DataFrame) -> DataFrame:
    """Return closed and pending orders, each assigned a ``subset``: train, test or pending."""
    status = F.col("status")
    subset = (
        F.when(status == "pending", status)
        .when(is_test_order(), "test")
        .otherwise("train")
    )
    valid_df = orders.filter(
        F.col("order_id").isNotNull() & status.isin(*schemas.ORDER_STATUSES)
    )
    return valid_df.withColumn("subset", subset)


def features() -> dict[str, Column]:
    """Return log-scaled order size features, a missing-value flag and a cyclical hour encoding."""
    value = F.col("total_order_value")
    angle = F.radians(F.hour("order_ts") * 15)

    def log_scale(column: Column) -> Column:
        return F.log1p(F.greatest(column.cast("double"), F.lit(0.0)))

    return {
        "log_value": log_scale(value),
        "log_quantity": log_scale(F.col("quantity")),
        "log_price": log_scale(unit_price(F.col("price"))),
        "has_no_value": F.when(value > 0, 0.0).otherwise(1.0),
        "hour_sine": F.coalesce(F.sin(angle), F.lit(0.0)),
        "hour_cosine": F.coalesce(F.cos(angle), F.lit(0.0)),
    }


def train(rows: DataFrame) -> LinearModel:
    """Fit a logistic regression to the training examples."""
    train_df = rows.filter(F.col("subset") == "train")
    if train_df.isEmpty():
        log.warning("There is no closed order to learn from")
        return LinearModel()
    regression = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-4
    )
    return LinearModel.fit(regression, train_df, features(), _label())


def score(model: LinearModel, orders: DataFrame) -> DataFrame:
    """Add the cancellation probability to cleaned orders as ``risk``."""
    return orders.withColumn("risk", 1 / (1 + F.exp(-model.score(features()))))


def evaluate(scores: DataFrame) -> float:
    """Log and return the ROC AUC on the test set."""
    test_df = scores.filter(F.col("subset") == "test").select(
        "risk", _label().alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
    log.info("The area under the ROC curve of the test orders is %.3f", auc)
    return auc


def _label() -> Column:
    return (F.col("status") == "cancelled").cast("double")
