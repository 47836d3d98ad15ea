"""Predict delivery duration at pickup time."""

import logging
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.geo import distance_m
from waybill.models.linear import LinearModel, is_test_order

log = logging.getLogger(__name__)

# Endpoints further apart than this indicate a bad GPS fix, so the distance is treated as unknown.
MAX_TRIP_M = 20_000
# Clock errors and forgotten reports produce outliers lasting hours. Residuals beyond this fraction
# of the median duration are penalized linearly rather than quadratically.
HUBER_DELTA_FRACTION = 0.2
IRLS_ITERATIONS = 3
# Prior strength: roughly how many deliveries an hour of the day needs to outweigh regularization.
PRIOR_DELIVERIES = 15


class ErrorMetrics(NamedTuple):
    """Absolute test errors of the model and of the training-median baseline."""

    test_rows: int
    model_s: float | None
    baseline_s: float | None


def examples(routes: DataFrame) -> DataFrame:
    """Select routes with known endpoints, drop columns that leak the label and add ``is_test``."""
    valid_df = routes.filter(F.col("fixes") >= 2).drop("fixes", "path_m")
    return valid_df.withColumn("is_test", is_test_order())


def features() -> dict[str, Column]:
    """Return direct and Manhattan distance features, and distance-by-hour interaction terms."""
    start = (F.col("start_lat"), F.col("start_lon"))
    end = (F.col("end_lat"), F.col("end_lon"))
    corner = (start[0], end[1])
    hour = F.hour("picked_up_at")
    is_plausible = F.col("direct_m") <= MAX_TRIP_M

    def to_km(metres: Column) -> Column:
        return F.when(is_plausible, metres / 1000).otherwise(0.0)

    direct_km = to_km(F.col("direct_m"))
    return {
        "direct_km": direct_km,
        "sqrt_direct_km": F.sqrt(direct_km),
        "grid_km": to_km(distance_m(*start, *corner) + distance_m(*corner, *end)),
        # Scaled up so that the ridge penalty barely shrinks the estimate for these trips.
        "unknown_length": F.when(is_plausible, 0.0).otherwise(10.0),
        **{
            f"km_at_hour_{h}": F.when(hour == h, direct_km).otherwise(0.0)
            for h in range(24)
        },
    }


def train(rows: DataFrame) -> LinearModel:
    """Fit a ridge regression with Huber loss to all training examples by iterative reweighting."""
    train_df = rows.filter(~F.col("is_test"))
    actual = F.col("delivery_s")
    count, median_s = train_df.agg(
        F.count("*"), F.percentile_approx(actual, 0.5)
    ).first()
    if not count:
        log.warning("There is no delivery to learn from")
        return LinearModel()
    penalty = PRIOR_DELIVERIES * median_s / count
    regression = LinearRegression(
        solver="normal", standardization=False, regParam=penalty
    )
    model = LinearModel(median_s)
    delta_s = max(HUBER_DELTA_FRACTION * median_s, 1.0)
    for _ in range(IRLS_ITERATIONS):
        weight = delta_s / F.greatest(
            F.abs(actual - model.score(features())), F.lit(delta_s)
        )
        model = LinearModel.fit(regression, train_df, features(), actual, weight)
    return model


def predict(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_s`` to rows that have a pickup time, endpoints and ``direct_m``."""
    return trips.withColumn(
        "predicted_s", F.greatest(model.score(features()), F.lit(0.0))
    )


def evaluate(predictions: DataFrame) -> ErrorMetrics:
    """Log and return the mean absolute test errors of the model and the median baseline."""
    train_df = predictions.filter(~F.col("is_test"))
    actual = F.col("delivery_s")
    median_s = train_df.agg(F.percentile_approx(actual, 0.5)).first()[0]
    error_aggs = (
        F.avg(F.abs(actual - pred)) for pred in (F.col("predicted_s"), F.lit(median_s))
    )
    errors = ErrorMetrics(
        *predictions.filter("is_test").agg(F.count("*"), *error_aggs).first()
    )
    log.info(
        "Over %d test deliveries the model is off by %s s, and the median by %s s",
        *errors,
    )
    return errors
