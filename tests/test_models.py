"""Test models on held-out data and on synthetic data with known ground truth."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import as_multiset, run_sql_definition
from waybill import schemas
from waybill.analytics import deliveries, tracks
from waybill.data_folder import DataFolder
from waybill.functions.geo import METRES_PER_DEGREE, cell_offset
from waybill.models import (
    anomalies,
    cancellation,
    delivery_time,
    demand,
    handovers,
    queries,
    roads,
)
from waybill.models.linear import LinearModel
from waybill.models.routing import shortest_paths
from waybill.operators.rows import create_small_table
from waybill.plans.cleaning import clean_orders
from waybill.session import materialize
from waybill.sinks.tables import Table

FIX_SCHEMA = "courier_id string, event_time timestamp, lat double, lon double"
EVENT_SCHEMA = "order_id long, courier_id string, status string, ts timestamp"
ROUTE_SCHEMA = (
    "order_id long, picked_up_at timestamp, delivery_s long, fixes long, direct_m double, "
    "start_lat double, start_lon double, end_lat double, end_lon double"
)
NOON = datetime(2025, 3, 1, 12)


def test_delivery_time_model_beats_median_baseline_on_test_set(spark, sample_dir):
    predictions_pdf = queries.predict_delivery_time(spark, sample_dir).toPandas()
    routes = [
        r for r in run_sql_definition("delivery_routes", sample_dir) if r.fixes >= 2
    ]
    expected = ((r.order_id, r.order_id % 5 == 0, r.delivery_s) for r in routes)
    assert as_multiset(
        predictions_pdf.iloc[:, :3].itertuples(index=False)
    ) == as_multiset(expected)
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    median_s = predictions_pdf[~predictions_pdf.is_test].delivery_s.median()
    baseline_mae = (test_pdf.delivery_s - median_s).abs().mean()
    assert (
        test_pdf.delivery_s - test_pdf.predicted_s
    ).abs().mean() < 0.95 * baseline_mae


def test_cancellation_model_ranks_cancelled_orders_higher_on_test_set(
    spark, sample_dir
):
    scores_pdf = queries.predict_cancellation(spark, sample_dir).toPandas()
    assert (scores_pdf.subset == "pending").equals(scores_pdf.status == "pending")
    test_pdf = scores_pdf[scores_pdf.subset == "test"]
    cancelled_risk, delivered_risk = (
        test_pdf.risk[test_pdf.status == s].values for s in ("cancelled", "delivered")
    )
    assert (test_pdf.order_id % 5 == 0).all() and (
        cancelled_risk[:, None] > delivered_risk
    ).mean() > 0.7


def test_delivery_time_model_learns_pace_and_rush_hour_despite_outliers(spark):
    rng, routes = random.Random(1), []
    for order_id in range(2000):
        km = rng.uniform(0.5, 5)
        hour = rng.choice([8, 12, 18])
        is_duration_outlier = order_id % 50 == 1
        is_distance_outlier = order_id % 50 == 2
        duration_s = (
            120 + km * (300 if hour == 18 else 200) + is_duration_outlier * 50_000
        )
        distance_m = 1000 * (9000 if is_distance_outlier else km)
        trip = (distance_m, 0.0, 0.0, distance_m / METRES_PER_DEGREE, 0.0)
        routes.append((order_id, NOON.replace(hour=hour), int(duration_s), 5, *trip))
    examples_df = delivery_time.examples(
        create_small_table(spark, routes, ROUTE_SCHEMA)
    )
    metrics = delivery_time.evaluate(
        delivery_time.predict(delivery_time.train(examples_df), examples_df)
    )
    assert metrics.test_rows == 400 and metrics.model_s < 10 < 200 < metrics.baseline_s


@pytest.mark.parametrize("cancelled_from", [30, 1000])
def test_cancellation_model_learns_price_threshold_and_handles_single_class(
    spark, cancelled_from
):
    def make_order(order_id: int, price: int | None) -> tuple:
        status = "cancelled" if (price or 0) >= cancelled_from else "delivered"
        return order_id, None, None, 1, price and str(price), status, None, None

    orders = [make_order(n, n % 61 or None) for n in range(600)]
    examples_df = cancellation.examples(
        clean_orders(create_small_table(spark, orders, schemas.ORDER.toDDL()))
    )
    scores = (
        cancellation.score(cancellation.train(examples_df), examples_df)
        .where("subset = 'test'")
        .collect()
    )
    assert (
        np.mean([(row.risk > 0.5) == (row.status == "cancelled") for row in scores])
        > 0.95
    )


def test_predictions_are_finite_for_outliers_and_missing_inputs(spark, awkward_dir):
    predicted_s = (
        queries.predict_delivery_time(spark, awkward_dir).toPandas().predicted_s
    )
    assert (
        len(predicted_s) and np.isfinite(predicted_s).all() and (predicted_s >= 0).all()
    )
    assert (
        queries.predict_cancellation(spark, awkward_dir)
        .toPandas()
        .risk.between(0, 1)
        .all()
    )
    forecast_orders = (
        queries.forecast_demand(spark, awkward_dir).toPandas().forecast_orders
    )
    assert (
        len(forecast_orders)
        and np.isfinite(forecast_orders).all()
        and (forecast_orders >= 0).all()
    )


def test_models_have_no_test_label_leakage_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    views = DataFolder(spark, sample_dir).views
    table = Table(spark, str(tmp_path))
    for module, source_df, label_col, perturbed_label in (
        (delivery_time, views.routes, "delivery_s", "if(is_test, 1, delivery_s)"),
        (
            cancellation,
            views.orders,
            "status",
            "if(subset = 'train', status, 'cancelled')",
        ),
    ):
        examples_df = materialize(module.examples(source_df))
        model = module.train(examples_df)
        assert module.train(
            examples_df.withColumn(label_col, F.expr(perturbed_label))
        ).weights == pytest.approx(model.weights, rel=1e-6, abs=1e-9)
        model.save(table)
        assert LinearModel.load(table) == model
        assert module.train(examples_df.where("false")) == LinearModel()


def test_demand_forecast_beats_daily_mean_baseline(spark, data_root):
    views = DataFolder(spark, data_root / "sf0.1").views
    forecast_df, metrics = demand.backtest(
        demand.daily_orders(views.orders, views.inventory)
    )
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.groupby("category").order_date.nunique() == 7).all()
    assert (
        forecast_pdf.actual_orders - forecast_pdf.forecast_orders
    ).abs().sum() == pytest.approx(metrics.forecast)
    assert metrics.test_orders > 2000 and metrics.forecast < 0.6 * metrics.baseline


def test_demand_forecast_reproduces_weekly_seasonality_without_leakage(spark):
    days = [date(2025, 3, 1) + timedelta(n) for n in range(24)]
    train_rows = [
        ("tea", day, 10 * day.weekday()) for day in days[:-7] if day.weekday()
    ]
    test_rows = [("tea", days[-2], 999), ("new", days[-1], 5)]
    daily_df = create_small_table(
        spark, train_rows + test_rows, "category string, order_date date, orders long"
    )
    forecast_df, _ = demand.backtest(daily_df)
    actual_orders = {row[:2]: row[2] for row in test_rows}
    expected = [
        (
            category,
            day,
            actual_orders.get((category, day), 0),
            pytest.approx(10 * day.weekday() * (category == "tea")),
        )
        for category, day in itertools.product(["new", "tea"], days[-7:])
    ]
    assert sorted(map(tuple, forecast_df.collect())) == expected


def test_zones_are_compact_and_deliveries_map_to_nearest_centroid(spark, data_dir):
    zones_pdf = queries.delivery_zones(spark, data_dir).toPandas()
    routes = run_sql_definition("delivery_routes", data_dir)
    dropoffs = [(r.order_id, r.end_lat, r.end_lon) for r in routes if r.fixes]
    assert as_multiset(zones_pdf.iloc[:, :3].itertuples(index=False)) == as_multiset(
        dropoffs
    )
    zone_sse = area_sse = 0
    for _, area_pdf in zones_pdf.groupby(["area_y", "area_x"]):
        points = area_pdf[["lat", "lon"]].values
        assigned_centroids = area_pdf[["centre_lat", "centre_lon"]].values
        centroids_pdf = area_pdf[
            ["zone_no", "centre_lat", "centre_lon"]
        ].drop_duplicates()
        assert (
            centroids_pdf.zone_no.is_unique
            and centroids_pdf.zone_no.between(0, 7).all()
        )
        min_sq_distances = (
            ((points[:, None] - centroids_pdf.values[:, 1:]) ** 2)
            .sum(axis=2)
            .min(axis=1)
        )
        assert ((points - assigned_centroids) ** 2).sum(axis=1) == pytest.approx(
            min_sq_distances
        )
        zone_sse += min_sq_distances.sum()
        area_sse += ((points - points.mean(axis=0)) ** 2).sum()
    assert zone_sse <= 0.3 * area_sse


def test_injected_anomalies_are_flagged_without_false_positives(spark):
    rng = random.Random(1)
    fixes = []
    events = []
    order_ids = itertools.count()
    for courier in [
        *anomalies.SIGNALS,
        "gps_off",
        "one_spike",
        *(f"honest{n}" for n in range(60)),
    ]:
        for minute in range(120):
            lat = abs(minute % 20 - 10) * 0.003 + rng.gauss(0, 5e-5)
            lat += (courier == "jumps" and minute % 6 == 1) or (courier, minute) == (
                "one_spike",
                5,
            )
            lat = fixes[-1][2] if courier == "frozen_steps" and minute % 2 else lat
            if courier != "unlocated_deliveries" or not 4 <= minute % 20 <= 16:
                fixes.append((courier, NOON + timedelta(minutes=minute), lat, 0.0))
        delivery_minutes = {"unmoved_deliveries": 20, "instant_deliveries": 0.9}.get(
            courier, 10
        )
        for start, order_id in zip(range(0, 100, 20), order_ids):
            for status, minute in (
                ("picked_up", start),
                ("delivered", start + delivery_minutes),
            ):
                events.append(
                    (order_id, courier, status, NOON + timedelta(minutes=minute))
                )
    fixes = create_small_table(spark, fixes, FIX_SCHEMA).where(
        "courier_id != 'gps_off'"
    )
    events = create_small_table(spark, events, EVENT_SCHEMA)
    located_df = deliveries.locate_status_events(events, fixes)
    scores_df = anomalies.score_shifts(
        anomalies.count_shift_signals(tracks.build_shift_steps(fixes), located_df)
    )
    flagged_df = scores_df.where("is_unusual").select("courier_id", "main_sign")
    expected = {signal: signal for signal in anomalies.SIGNALS} | {
        "gps_off": "unlocated_deliveries"
    }
    assert as_multiset(flagged_df) == as_multiset(expected.items())


def test_anomaly_scores_cover_all_steps_and_reported_deliveries(spark, data_dir):
    scores = queries.unusual_shifts(spark, data_dir).collect()
    shifts = run_sql_definition("courier_shifts", data_dir)
    events = run_sql_definition("backfill_status_events", data_dir)
    delivered_order_ids = {
        e.order_id for e in events if e.status == "delivered" and e.courier_id and e.ts
    }
    assert sum(row.deliveries for row in scores) == len(delivered_order_ids)
    assert sum(row.steps for row in scores) == sum(shift.fixes - 1 for shift in shifts)
    for courier, start, end, *_ in shifts:
        assert (
            sum(
                row[0] == courier and row[1] <= start <= end <= row[2] for row in scores
            )
            == 1
        )
    assert all(0 <= row.score < math.inf for row in scores)


@pytest.mark.parametrize("tilt", [0, 0.5])
def test_map_matching_recovers_street_grid_and_corrects_corner_cutting(spark, tilt):
    rng = random.Random(1)
    block_m = 1000
    step_m = 350
    noise_m = 8
    fixes = []
    ground_truth = {}

    def to_lat_lon(position: complex) -> tuple[float, float]:
        position *= complex(math.cos(tilt), math.sin(tilt)) / METRES_PER_DEGREE
        return 40 + position.imag, -3 + position.real / math.cos(math.radians(40))

    for courier in range(150):
        waypoints = [complex(rng.randrange(4), rng.randrange(4))]
        heading = 1
        while len(waypoints) < 16:
            candidate = waypoints[-1] + heading * rng.choice([1, 1j, -1j])
            if 0 <= candidate.real <= 3 and 0 <= candidate.imag <= 3:
                heading = candidate - waypoints[-1]
                waypoints.append(candidate)
        start_offset_m = rng.uniform(0, step_m)
        for minute in range(40):
            leg, fraction = divmod((start_offset_m + minute * step_m) / block_m, 1)
            a = waypoints[int(leg)]
            b = waypoints[int(leg) + 1]
            position, time = (a + (b - a) * fraction) * block_m, NOON + timedelta(
                minutes=minute
            )
            noise = complex(rng.gauss(0, noise_m), rng.gauss(0, noise_m))
            fixes.append((str(courier), time, *to_lat_lon(position + noise)))
            ground_truth[str(courier), time] = to_lat_lon(position)
    fixes.append(("astray", NOON, 10.0, 10.0))

    steps_df = roads.with_straightness(
        tracks.build_shift_steps(create_small_table(spark, fixes, FIX_SCHEMA))
    )
    result_pdf = roads.match_tracks(
        steps_df, materialize(roads.learn_segments(steps_df))
    ).toPandas()
    assert (
        len(result_pdf) == len(fixes)
        and result_pdf[result_pdf.courier_id == "astray"].road_lat.isna().all()
    )
    snapped_pdf = result_pdf.dropna(subset="road_lat")
    true_positions = np.array(
        [
            ground_truth[key]
            for key in zip(snapped_pdf.courier_id, snapped_pdf.event_time)
        ]
    )
    raw_error = np.linalg.norm(snapped_pdf[["lat", "lon"]] - true_positions)
    snapped_error = np.linalg.norm(
        snapped_pdf[["road_lat", "road_lon"]] - true_positions
    )
    assert len(snapped_pdf) > 0.98 * len(result_pdf) and snapped_error < raw_error
    turns_pdf = result_pdf[result_pdf.straight_m < 0.85 * step_m]
    assert (turns_pdf.riding_m - step_m).abs().mean() < 0.5 * (
        turns_pdf.straight_m - step_m
    ).abs().mean()
    assert result_pdf.riding_m.mean() == pytest.approx(step_m, rel=0.02)


def test_map_matching_preserves_all_fixes(spark, data_dir):
    rows = queries.infer_road_network(spark, data_dir).collect()
    assert as_multiset(r[:4] for r in rows) == as_multiset(
        r[:4] for r in run_sql_definition("courier_tracks", data_dir)
    )
    routed_rows = [row for row in rows if row.riding_m is not None]
    assert all(
        r.straight_m <= r.riding_m <= roads.MAX_DETOUR_RATIO * r.straight_m
        for r in routed_rows
    )
    segments = {row[:2] for row in queries.road_segments(spark, data_dir).collect()}
    assert {(row.node_a, row.node_b) for row in rows} <= segments | {(None, None)}


def test_shortest_paths_span_multiple_tiles_within_distance_budget(spark):
    cells = [(0, x) for x in range(200)] + [(y, 200) for y in range(201)]
    nodes = [(cell_offset(y, x) + 2**31, y / 2000, x / 2000) for y, x in cells]
    segments_df = create_small_table(
        spark,
        ((*a, *b, 55.0) for a, b in itertools.pairwise(nodes)),
        "node_a long, lat_a double, lon_a double, node_b long, lat_b double, lon_b double, "
        "length_m double",
    )
    trip_specs = [(0, 400, 22_000.0), (400, 0, 21_999.0), (0, 1, 500.0), (0, 2, 500.0)]
    trips = [(nodes[a][0], nodes[b][0], budget_m) for a, b, budget_m in trip_specs]
    trips = create_small_table(
        spark, trips, "source long, target long, budget_m double"
    )
    paths_df = shortest_paths(trips, segments_df, 2000).select(
        "first_via", "last_via", "between_m"
    )
    expected = [
        (nodes[1][1:], nodes[399][1:], 398 * 55),
        (nodes[1][1:], nodes[1][1:], 0),
    ]
    assert as_multiset(paths_df) == as_multiset(expected)


def test_handover_inference_beats_baseline_without_label_leakage(spark, sample_dir):
    views = DataFolder(spark, sample_dir).views
    result_pdf = queries.infer_missing_deliveries(spark, sample_dir).toPandas()
    assert set(result_pdf.subset) == {"missing", "test"}
    assert (result_pdf.estimated_at >= result_pdf.picked_up_at).all()
    trips = [
        r for r in run_sql_definition("order_milestones", sample_dir) if r.courier_id
    ]
    median_s = np.median(
        [r.delivery_s for r in trips if r.order_id % 5 and r.delivery_s]
    )
    test_pdf = result_pdf[result_pdf.subset == "test"]
    baseline_errors = (
        (test_pdf.delivered_at - test_pdf.picked_up_at).dt.total_seconds() - median_s
    ).abs()
    model_errors = (
        (test_pdf.delivered_at - test_pdf.estimated_at).dt.total_seconds().abs()
    )
    assert (
        len(test_pdf) >= 150 and model_errors.median() <= 0.6 * baseline_errors.median()
    )

    perturbed_label = F.expr(
        "if(order_id % 5 = 0, delivered_at + INTERVAL 1 DAY, delivered_at)"
    )
    milestones_df = views.milestones.withColumn("delivered_at", perturbed_label)
    rerun_df, _ = handovers.infer_missing_deliveries(
        milestones_df, views.orders, views.steps
    )
    estimates = zip(result_pdf.order_id, result_pdf.estimated_at)
    assert as_multiset(rerun_df.select("order_id", "estimated_at")) == as_multiset(
        estimates
    )
