"""Entry points that train and apply the models on a ``DataFolder``."""

from pyspark.sql import DataFrame, SparkSession

from waybill.data_folder import DataFolder
from waybill.models import (
    anomalies,
    cancellation,
    delivery_time,
    demand,
    handovers,
    roads,
    zones,
)
from waybill.session import materialize
from waybill.sinks.tables import Table


def predict_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict delivery duration at pickup, and score all deliveries.

    Every fifth order is held out, and the test error is logged alongside a median baseline. The
    model is saved for later scoring.
    """
    data = DataFolder(spark, data_dir)
    examples = materialize(delivery_time.examples(data.views.routes))
    model = delivery_time.train(examples)
    model.save(Table(spark, data.output("delivery_time_model")))
    predictions = delivery_time.predict(model, examples)
    delivery_time.evaluate(predictions)
    return predictions.select("order_id", "is_test", "delivery_s", "predicted_s")


def infer_missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate handover times from GPS tracks for orders with no delivery report.

    Every fifth reported delivery is held out and also estimated, and the test error is logged
    alongside a median-duration baseline.
    """
    views = DataFolder(spark, data_dir).views
    return handovers.infer_missing_deliveries(
        views.milestones, views.orders, views.steps
    )[0]


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation model on closed orders, and score both closed and pending orders.

    Every fifth closed order is held out, and the test ROC AUC is logged. The model is saved for
    later scoring.
    """
    data = DataFolder(spark, data_dir)
    examples = materialize(cancellation.examples(data.views.orders))
    model = cancellation.train(examples)
    model.save(Table(spark, data.output("cancellation_model")))
    scores = cancellation.score(model, examples)
    cancellation.evaluate(scores)
    return scores.select("order_id", "status", "subset", "risk")


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's daily orders per category from the preceding weeks.

    Each row has forecast and actual orders. The error is logged alongside a daily-mean baseline.
    """
    views = DataFolder(spark, data_dir).views
    test_week, _ = demand.backtest(demand.daily_orders(views.orders, views.inventory))
    return test_week


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each service area's drop-off locations into up to eight zones.

    The centroids are saved so that later deliveries can be assigned to the same zones.
    """
    data = DataFolder(spark, data_dir)
    points = materialize(zones.delivery_points(data.views.routes))
    centroids = Table(spark, data.output("zone_centres"))
    centroids.replace(zones.fit_centroids(points))
    return zones.assign_zones(points, centroids.read())


def unusual_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shift for signals of GPS spoofing or false delivery reports.

    Each row has the counts behind its ``score`` and its top signal in ``main_sign``. Shifts flagged
    ``is_unusual`` need review, since a faulty device can also trigger the flag.
    """
    views = DataFolder(spark, data_dir).views.with_stored_fixes()
    return anomalies.score_shifts(
        anomalies.count_shift_signals(views.steps, views.located_events)
    )


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the road network from GPS tracks, with a traversal count for each segment."""
    return roads.learn_segments(
        roads.with_straightness(DataFolder(spark, data_dir).views.steps)
    )


def infer_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the road network, then map-match each GPS fix to get on-road distances.

    Returns one row per fix, with the on-road ``riding_m`` and the straight-line ``straight_m``.
    """
    data = DataFolder(spark, data_dir)
    steps = materialize(roads.with_straightness(data.views.steps))
    network = Table(spark, data.output("road_segments"))
    network.replace(roads.learn_segments(steps))
    return roads.match_tracks(steps, network.read())
