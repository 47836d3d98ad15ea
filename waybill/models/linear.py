"""Shared train/test split, persistence and scoring for the linear models.

MLlib fits the weights. Scoring is a plain column expression, so it needs no UDF and works the
same on batch and streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.rows import create_small_table
from waybill.sinks.tables import Table

TEST_SPLIT_MODULUS = 5
INTERCEPT = "intercept"


def is_test_order() -> Column:
    """Flag test orders by id alone, so the train/test split stays stable as the tables grow."""
    return F.pmod("order_id", TEST_SPLIT_MODULUS) == 0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature name. With none, it predicts the intercept."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        weight: Column | float = 1.0,
    ) -> "LinearModel":
        vector = array_to_vector(F.array(*features.values()))
        examples = df.select(vector, label, F.lit(weight)).toDF(
            "features", "label", "weight"
        )
        fitted = estimator.setWeightCol("weight").fit(examples)
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        weights = dict(table.read().collect())
        return cls(weights.pop(INTERCEPT), weights)

    def save(self, table: Table) -> None:
        weights = {INTERCEPT: self.intercept, **self.weights}.items()
        table.replace(
            create_small_table(table.spark, weights, "feature string, weight double")
        )

    def score(self, features: Mapping[str, Column]) -> Column:
        terms = (
            weight * features[name] for name, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))
