"""Compare generic operators to Python references, using synthetic data with one hot key."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import as_multiset
from waybill.operators import asof, graphs, proximity, skew, timelines
from waybill.operators.groups import map_sorted_groups
from waybill.operators.rows import (
    select_existing_columns,
    create_small_table,
    sort_balanced,
    union_by_name,
)
from waybill.operators.totals import with_subtotals

DAY_S = timelines.BLOCK_S


def make_boundary_times(count: int, seed: int = 1) -> list[tuple[str, int]]:
    """Generate sorted, distinct (key, second) pairs clustered around block boundaries."""
    rng = random.Random(seed)
    seconds = (
        rng.choice([-1, 0, 1, 5]) * DAY_S + rng.randint(-99, 99) for _ in range(count)
    )
    return sorted({(rng.choice("aaaaaabcde"), second) for second in seconds})


def at_second(second: int | None) -> datetime | None:
    return None if second is None else datetime(1970, 1, 1) + timedelta(seconds=second)


@pytest.mark.parametrize("within_s", [None, 10])
def test_previous_rows_are_found_across_blocks(spark, within_s):
    rows = make_boundary_times(200)
    args = (
        create_small_table(spark, rows, "key string, t long"),
        ["key"],
        F.col("t"),
        ["t"],
    )
    if within_s is None:
        lagged_df = timelines.with_previous(*args)
    else:
        lagged_df = timelines.with_recent_previous(*args, within_s)
    expected = [
        (
            key,
            t,
            (
                prev_t
                if key == prev_key and t - prev_t <= (within_s or t - prev_t)
                else None
            ),
        )
        for (prev_key, prev_t), (key, t) in itertools.pairwise([(None, 0), *rows])
    ]
    assert as_multiset(lagged_df.select("key", "t", "previous.t")) == as_multiset(
        expected
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_running_values_carry_across_blocks(spark, many_tasks, balanced):
    rows = make_boundary_times(200)
    df = create_small_table(spark, rows, "key string, t long")
    t = F.col("t")
    if balanced:
        df = timelines.with_balanced_blocks(df, ["key", "t"])
    else:
        df = df.withColumn(timelines.BLOCK, timelines.time_block(t))
    assert df.filter("key = 'a'").select(timelines.BLOCK).distinct().count() > 3
    sparse_col = F.when(t % 17 == 0, t)
    running_df = timelines.with_running(
        df, ["key"], ["t"], {"s": t}, {"back": sparse_col}, {"on": sparse_col}
    )
    expected = [
        (
            key,
            current_t,
            sum(s for k, s in rows if k == key and s <= current_t),
            max(
                (s for k, s in rows if k == key and s <= current_t and s % 17 == 0),
                default=None,
            ),
            min(
                (s for k, s in rows if k == key and s >= current_t and s % 17 == 0),
                default=None,
            ),
        )
        for key, current_t in rows
    ]
    assert as_multiset(running_df.select("key", "t", "s", "back", "on")) == as_multiset(
        expected
    )


def test_adjacent_periods_merge_across_blocks(spark):
    periods = [(t, t + 1) for t in range(60) if t not in (2, 4, 41)]
    schema = (
        f"key string, started_at long, ended_at long, {timelines.BLOCK} long, n long"
    )
    df = create_small_table(
        spark, [("a", start, end, end // 10, 1) for start, end in periods], schema
    )
    expected = [("a", 0, 2, 2), ("a", 3, 4, 1), ("a", 5, 41, 36), ("a", 42, 60, 18)]
    assert as_multiset(
        timelines.merge_adjacent_periods(df, ["key"], ["n"])
    ) == as_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, many_tasks, how
):
    rows = make_boundary_times(300) + [(None, 0), ("z", 0)] * 30
    left_df = create_small_table(spark, rows, "key string, t long")
    right_df = create_small_table(
        spark, make_boundary_times(20, 2) + [(None, 0)], "key string, u long"
    )
    joined_df = skew.salted_join(left_df, right_df, "key", how, rows_per_salt=10)
    assert as_multiset(joined_df) == as_multiset(left_df.join(right_df, "key", how))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == "a"}) > 3


def test_bundles_respect_size_limit_and_preserve_all_rows(spark):
    rows = make_boundary_times(300) + [("a", 0)] * 100
    df = create_small_table(spark, rows, "key string, t long")
    bundles = (
        skew.SaltPlan(df, "key", rows_per_salt=50)
        .bundle(df, 8)
        .drop("bundle_id")
        .collect()
    )
    assert max(len(bundle) for _, bundle in bundles) == 8
    assert as_multiset(
        (key, t) for key, bundle in bundles for (t,) in bundle
    ) == as_multiset(rows)


def test_asof_join_matches_latest_row_with_unbounded_lookback(spark):
    lookups = make_boundary_times(300) * 2 + [("a", None), (None, 5), ("z", 5)]
    changes = make_boundary_times(40, 2)
    left_df = create_small_table(
        spark, [(k, at_second(t)) for k, t in lookups], "key string, t timestamp"
    )
    versions = [(k, t, at_second(t)) for k, t in changes]
    right_df = create_small_table(spark, versions, "key string, v int, u timestamp")

    def get_version_asof(key, t):
        return max(
            (s for k, s in changes if k == key and t is not None and s <= t),
            default=None,
        )

    joined_df = asof.asof_join(left_df, right_df, "key", "t", "u", block_s=30)
    assert as_multiset(joined_df) == as_multiset(
        (k, at_second(t), get_version_asof(k, t), at_second(get_version_asof(k, t)))
        for k, t in lookups
    )


def test_proximity_join_matches_each_pair_once_near_pole_and_antimeridian(spark):
    rng = random.Random(1)
    positions = [(90 - rng.random() / 1000, rng.uniform(-180, 180)) for _ in range(80)]
    positions += [
        (rng.gauss(0, 3e-4), (rng.gauss(0, 3e-4) % 360) - 180) for _ in range(80)
    ]
    rows = [
        (n, *position, at_second(rng.randint(-90, 90)))
        for n, position in enumerate(positions)
    ]
    df = create_small_table(
        spark, rows, "id int, lat double, lon double, event_time timestamp"
    )
    expected = [
        (a[0], b[0])
        for a, b in itertools.product(rows, repeat=2)
        if brute_force.haversine_m(a[1:3], b[1:3]) <= 50
        and -10 <= (b[3] - a[3]).total_seconds() <= 30
    ]
    pairs_df = proximity.proximity_join(
        df, df, proximity.SearchBounds(50, before_s=10, after_s=30)
    )
    assert as_multiset(pairs_df.select("probe.id", "point.id")) == as_multiset(expected)


def test_nearest_join_finds_neighbours_in_dense_and_sparse_regions(spark):
    rng = random.Random(1)
    std_devs = rng.choices([0, 0.0005, 0.005, 0.05], weights=[1, 30, 3, 2], k=1500)
    rows = [
        (n, rng.gauss(40, s), rng.gauss(7, s), at_second(0))
        for n, s in enumerate(std_devs)
    ]
    df = create_small_table(
        spark, rows, "id int, lat double, lon double, event_time timestamp"
    )
    expected = []
    for a in rows:
        neighbours = sorted(
            (brute_force.haversine_m(a[1:3], b[1:3]), b[0]) for b in rows if b != a
        )
        expected += [
            (a[0], rank, b)
            for rank, (distance_m, b) in enumerate(neighbours[:3], 1)
            if distance_m <= 2000
        ]
    is_not_self = F.col("point.id") != F.col("probe.id")
    bounds = proximity.SearchBounds(2000)
    nearest_df = proximity.nearest_join(
        df, df, bounds, "id", 3, is_not_self, ["point.id"]
    )
    assert as_multiset(nearest_df.select("id", "nearness", "point.id")) == as_multiset(
        expected
    )


def test_groups_are_preserved_across_arrow_batches(spark, many_tasks):
    rows = make_boundary_times(200)
    df = create_small_table(spark, rows, "key string, t long")
    first_rows_df = map_sorted_groups(
        df, ["key"], ["t"], lambda pdf, starts: pdf.iloc[starts], "key string, t long"
    )
    assert as_multiset(first_rows_df) == as_multiset(dict(reversed(rows)).items())


def test_connected_components_span_multiple_chunks(spark, many_tasks):
    rng = random.Random(1)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *itertools.pairwise(range(300, 400)),
        (999, 999),
    ]
    edges += [(500, leaf) for leaf in range(400, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    labels_df = graphs.connected_components(
        create_small_table(spark, edges, "source long, target long"), 40
    )
    assert as_multiset(labels_df) == as_multiset(
        brute_force.connected_components(edges).items()
    )


def test_cheapest_paths_handle_repeated_tile_crossings(spark):
    rng = random.Random(1)
    costs = {
        (rng.randrange(80), rng.randrange(80)): rng.randint(1, 30) for _ in range(200)
    }
    rows = [(*edge, cost) for edge, cost in costs.items()]
    edges_df = create_small_table(spark, rows, "source long, target long, cost long")
    sources_df = create_small_table(spark, [(0,), (0,), (999,)], "node long")
    min_costs_df = graphs.cheapest_paths(
        edges_df, sources_df, lambda node: F.floor(node / 20)
    )
    expected = brute_force.shortest_paths(costs, [0, 999])
    assert as_multiset(min_costs_df) == as_multiset(
        (node, cost) for node, (cost, _) in expected.items()
    )


def test_sort_balanced_distributes_duplicate_keys_across_partitions(spark, many_tasks):
    sorted_df = sort_balanced(
        spark.range(800, numPartitions=8).selectExpr("sign(id + 1) AS k"), "k"
    )
    assert len(set(sorted_df.select(F.spark_partition_id()).collect())) > 3


def test_subtotals_include_grand_total_for_empty_input(spark):
    report_df = with_subtotals(
        spark.range(0), {"id": ["id"]}, F.count("*").alias("rows")
    )
    assert as_multiset(report_df) == as_multiset([("total", None, 0)])


def test_union_and_select_by_name_handle_missing_columns(spark):
    union_df = union_by_name(
        [spark.sql("SELECT 't' AS ts, 1 AS extra"), spark.sql("SELECT 7 AS order_id")]
    )
    selected_df = select_existing_columns(union_df, ["order_id", "status", "ts"])
    assert (selected_df.columns, as_multiset(selected_df)) == (
        ["order_id", "ts"],
        as_multiset([(None, "t"), (7, None)]),
    )
