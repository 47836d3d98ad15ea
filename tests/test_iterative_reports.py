"""Compare reports with no SQL equivalent to Python references run on SQL-defined tracks and events."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests import brute_force
from tests.comparing import as_multiset, run_sql_definition
from waybill.analytics import queries, reachability, thinning, tracks
from waybill.analytics.rounds import plan_delivery_rounds
from waybill.operators.rows import create_small_table

FIX_SCHEMA = "courier_id string, event_time timestamp, lat double, lon double"


def get_grid_cell(row, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row.lat * cells_per_degree), math.floor(
        row.lon * cells_per_degree
    )


def get_cell_transitions(data_dir, cells_per_degree: int) -> list[tuple]:
    steps = itertools.pairwise(sorted(run_sql_definition("courier_tracks", data_dir)))
    transitions = (
        (
            get_grid_cell(a, cells_per_degree),
            get_grid_cell(b, cells_per_degree),
            b.step_s,
        )
        for a, b in steps
        if b.plausible
    )
    return [transition for transition in transitions if transition[0] != transition[1]]


def reference_regions(counts: Counter) -> dict:
    dense_cells = {cell for cell, count in counts.items() if count >= 5}
    offsets = list(itertools.product((-1, 0, 1), repeat=2))
    adjacent_pairs = [
        ((y, x), (y + dy, x + dx)) for y, x in dense_cells for dy, dx in offsets
    ]
    return brute_force.connected_components(
        pair for pair in adjacent_pairs if pair[1] in dense_cells
    )


def group_by_courier(fixes):
    for courier, rows in itertools.groupby(sorted(fixes), key=lambda fix: fix[0]):
        yield courier, [tuple(row[1:4]) for row in rows]


def reference_despike_tracks(fixes) -> Counter:
    return as_multiset(
        (c, *fix)
        for c, track in group_by_courier(fixes)
        for fix in brute_force.despike(track)
    )


def split(fixes) -> Counter:
    return as_multiset(
        (c, *fix)
        for c, track in group_by_courier(fixes)
        for fix in brute_force.track_end_times(track)
    )


def reference_simplify_tracks(fixes) -> Counter:
    shifts = defaultdict(list)
    for courier, track in group_by_courier(fixes):
        for prev_fix, fix in itertools.pairwise([(datetime.min,), *track]):
            if fix[0] - prev_fix[0] > timedelta(seconds=1800):
                shift_start = fix[0]
            shifts[courier, shift_start].append(fix)
    return as_multiset(
        (c, *fix, t)
        for (c, t), shift in shifts.items()
        for fix in brute_force.simplify_track(shift)
    )


@pytest.fixture(scope="module")
def shared_login() -> list[tuple]:
    """Generate GPS fixes that include a login shared by three distant devices for days, with no long gaps."""
    rng = random.Random(1)
    time = datetime(2025, 3, 1, 20)
    fixes = []
    for step in range(2500):
        time += timedelta(seconds=rng.choice([1, 30, 60, 200, 300]))
        fixes.append(("pool", time, rng.choice([1.0, 2.0, 3.0]), rng.gauss(0, 0.001)))
        fixes.append(
            ("rider", time, math.sin(step / 150) / 500 * (step < 1200), step / 1e7)
        )
    before_midnight = datetime(2025, 3, 1, 23, 59)
    spikes = [(0, 1.0), (30, 5.0), (90, 5.0), (200_000, 5.0)]
    return fixes + [
        ("spiky", before_midnight + timedelta(seconds=s), lat, 0.0) for s, lat in spikes
    ]


def test_despike_tracks(spark, data_dir):
    expected = reference_despike_tracks(run_sql_definition("courier_tracks", data_dir))
    assert as_multiset(queries.despike_tracks(spark, data_dir)) == expected


def test_despiking_carries_last_valid_fix_across_midnight(
    spark, many_tasks, shared_login
):
    despiked_df = reachability.despike_tracks(
        create_small_table(spark, shared_login, FIX_SCHEMA)
    )
    assert as_multiset(despiked_df) == reference_despike_tracks(shared_login)
    assert reachability.despike_tracks(despiked_df).count() == despiked_df.count()


def test_split_shared_logins(spark, data_dir):
    expected = split(run_sql_definition("courier_tracks", data_dir))
    actual = queries.split_shared_logins(spark, data_dir).collect()
    assert as_multiset(actual) == expected
    track_fixes = sorted(
        ((row.courier_id, row.track_ended_at), *row[1:4]) for row in actual
    )
    for a, b in itertools.pairwise(track_fixes):
        assert (
            a[0] != b[0]
            or brute_force.haversine_m(a[2:], b[2:]) <= 40 * (b[1] - a[1]).seconds
        )


def test_split_shared_logins_separates_devices_across_days(
    spark, many_tasks, shared_login
):
    actual = reachability.split_shared_logins(
        create_small_table(spark, shared_login, FIX_SCHEMA)
    ).collect()
    assert as_multiset(actual) == split(shared_login)
    assert len({row.track_ended_at for row in actual if row.courier_id == "rider"}) == 1
    devices = {
        (row.track_ended_at, row.lat) for row in actual if row.courier_id == "pool"
    }
    assert len(devices) == len(dict(devices))


def test_simplify_tracks(spark, data_dir):
    expected = reference_simplify_tracks(run_sql_definition("courier_tracks", data_dir))
    assert as_multiset(queries.simplify_tracks(spark, data_dir)) == expected


def test_simplify_tracks_matches_reference_when_shift_exceeds_task_limit(
    spark, shared_login
):
    fixes = shared_login[:900] + [fix for fix in shared_login[900:] if fix[0] != "pool"]
    steps_df = tracks.build_shift_steps(create_small_table(spark, fixes, FIX_SCHEMA))
    assert as_multiset(
        thinning.simplify_tracks(steps_df, max_task_fixes=300)
    ) == reference_simplify_tracks(fixes)


def test_delivery_plan_meets_time_constraints_with_minimum_rounds(spark, data_dir):
    routes = {
        r.order_id: r
        for r in run_sql_definition("delivery_routes", data_dir)
        if r.fixes >= 2
    }

    def is_feasible_transition(a, b) -> bool:
        gap_s = (b.picked_up_at - a.picked_up_at).total_seconds() - a.delivery_s
        endpoints = (a.end_lat, a.end_lon), (b.start_lat, b.start_lon)
        return 0 <= gap_s <= 1800 and brute_force.haversine_m(*endpoints) <= 7 * gap_s

    plan = queries.plan_delivery_rounds(spark, data_dir).collect()
    stops_by_day = defaultdict(dict)
    assert sorted(stop.order_id for stop in plan) == sorted(routes)
    for stop in plan:
        stops_by_day[stop.work_date, stop.rounds][stop.round_id, stop.stop_no] = routes[
            stop.order_id
        ]
    assert (
        sum(map(len, stops_by_day.values())) == len(plan)
        and max(stop.stop_no for stop in plan) > 1
    )
    for (day, round_count), stops in stops_by_day.items():
        for (round_id, stop_no), route in stops.items():
            assert route.picked_up_at.date() == day
            assert (
                is_feasible_transition(stops[round_id, stop_no - 1], route)
                if stop_no > 1
                else route[0] == round_id
            )
        successors = {
            a: [b for b in stops if is_feasible_transition(stops[a], stops[b])]
            for a in stops
        }
        min_rounds = len(stops) - brute_force.maximum_matching_size(successors)
        assert round_count == len({round_id for round_id, _ in stops}) == min_rounds


def test_delivery_plan_uses_minimum_rounds_when_day_exceeds_task_limit(spark):
    rng = random.Random(1)
    noon = datetime(2025, 3, 1, 12)
    timings = [(rng.randrange(5000), rng.randrange(300, 900)) for _ in range(40)]
    timings += [(20_000, 300), (20_400, 300)]
    rows = [
        (n, noon + timedelta(seconds=start_s), duration_s)
        for n, (start_s, duration_s) in enumerate(timings)
    ]
    coordinate_exprs = (
        f"1D AS {end}_{axis}" for end in ("start", "end") for axis in ("lat", "lon")
    )
    routes_df = create_small_table(
        spark, rows, "order_id long, picked_up_at timestamp, delivery_s long"
    )
    routes_df = routes_df.selectExpr("*", "2 AS fixes", *coordinate_exprs)
    plan = plan_delivery_rounds(routes_df, max_task_links=100).collect()
    successors = {
        a: [
            b
            for b, (start_s, _) in enumerate(timings)
            if 0 <= start_s - sum(timings[a]) <= 1800
        ]
        for a in range(len(timings))
    }
    stops = {(stop.round_id, stop.stop_no): stop.order_id for stop in plan}
    assert len(plan) == len(timings) and sorted(stops.values()) == list(successors)
    for (round_id, stop_no), order_id in stops.items():
        assert (
            order_id in successors[stops[round_id, stop_no - 1]]
            if stop_no > 1
            else order_id == round_id
        )
    assert {stop.rounds for stop in plan} == {
        len(timings) - brute_force.maximum_matching_size(successors)
    }


def test_hotspot_regions(spark, data_dir):
    counts = Counter(
        get_grid_cell(fix, 1000)
        for fix in run_sql_definition("courier_tracks", data_dir)
    )
    regions = reference_regions(counts)
    sizes = Counter(regions.values())
    expected = (
        (*cell, counts[cell], *region, sizes[region])
        for cell, region in regions.items()
    )
    assert as_multiset(queries.hotspot_regions(spark, data_dir)) == as_multiset(
        expected
    )


def test_waiting_sites(spark, data_dir):
    stops = run_sql_definition("courier_stops", data_dir)
    sites = defaultdict(list)
    regions = reference_regions(Counter(get_grid_cell(stop, 1000) for stop in stops))
    for stop in (stop for stop in stops if get_grid_cell(stop, 1000) in regions):
        sites[regions[get_grid_cell(stop, 1000)]].append(
            (stop.lat, stop.lon, stop.duration_s)
        )
    expected = {}
    for site, site_stops in sites.items():
        lats, lons, durations_s = zip(*site_stops)
        centroid = pytest.approx(fmean(lats)), pytest.approx(fmean(lons))
        expected[site] = (
            *centroid,
            len(site_stops),
            sum(durations_s),
            max(durations_s),
        )
    actual = queries.waiting_sites(spark, data_dir).collect()
    assert expected and {row[:2]: row[2:] for row in actual} == expected


def test_handoff_groups(spark, data_dir):
    couriers_by_order = defaultdict(set)
    for event in run_sql_definition("backfill_status_events", data_dir):
        couriers_by_order[event.order_id] |= {event.courier_id} - {None}
    edges = (
        pair
        for couriers in couriers_by_order.values()
        for pair in itertools.product(couriers, repeat=2)
    )
    groups = brute_force.connected_components(edges)
    sizes = Counter(groups.values())
    expected = ((courier, group, sizes[group]) for courier, group in groups.items())
    assert as_multiset(queries.handoff_groups(spark, data_dir)) == as_multiset(expected)


def test_cell_traffic_rank(spark, data_dir):
    edges = [transition[:2] for transition in get_cell_transitions(data_dir, 100)]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = brute_force.page_rank(edges)
    expected = [
        (*c, in_degree[c], out_degree[c], pytest.approx(scores[c], rel=1e-10))
        for c in sorted(scores)
    ]
    assert (
        sorted(map(tuple, queries.cell_traffic_rank(spark, data_dir).collect()))
        == expected
    )


def test_travel_time_from_pickups(spark, data_dir):
    costs = {
        (a, b): seconds
        for a, b, seconds in sorted(get_cell_transitions(data_dir, 500), reverse=True)
    }
    events = run_sql_definition("locate_status_events", data_dir)
    pickup_cells = [
        get_grid_cell(e, 500) for e in events if e.status == "picked_up" and e.fix_time
    ]
    expected = (
        (*cell, *path)
        for cell, path in brute_force.shortest_paths(costs, pickup_cells).items()
    )
    assert as_multiset(
        queries.travel_time_from_pickups(spark, data_dir)
    ) == as_multiset(expected)


def test_active_couriers_are_estimated_within_five_percent(spark, data_dir):
    couriers_by_period = defaultdict(list)
    for ping in run_sql_definition("parsed_pings", data_dir):
        if ping.on_globe and ping.event_time and ping.courier_id is not None:
            day = ping.event_time.date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("total", None),
            ):
                couriers_by_period[period].append(ping.courier_id)
    expected = {
        period: (
            len(courier_ids),
            pytest.approx(len(set(courier_ids)), rel=0.05, abs=2),
        )
        for period, courier_ids in couriers_by_period.items()
    }
    estimates = queries.approx_active_couriers(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    speeds = defaultdict(list)
    for fix in run_sql_definition("courier_tracks", data_dir):
        if fix.plausible:
            speeds[fix.event_time.hour].append(fix.step_m / fix.step_s)
    estimates = queries.approx_speed_quantiles(spark, data_dir).collect()
    assert as_multiset(row[:2] for row in estimates) == as_multiset(
        itertools.product(speeds, (50, 90, 99))
    )
    for hour, percentile, count, speed in estimates:
        sorted_speeds = sorted(speeds[hour])
        lower_bound = sorted_speeds[
            max(math.floor(count * (percentile - 0.5) / 100), 1) - 1
        ]
        upper_bound = sorted_speeds[math.ceil(count * (percentile + 0.5) / 100) - 1]
        assert (
            count == len(sorted_speeds)
            and lower_bound - 1e-9 <= speed <= upper_bound + 1e-9
        )
