"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from waybill import schemas
from waybill.analytics import queries
from waybill.data_folder import DataFolder
from waybill.operators.decoding import decode_messages
from waybill.operators.skew import thin_copies
from waybill.plans import cleaning
from waybill.session import session_setting
from waybill.streaming.curation import with_listed_order


@pytest.fixture
def final_plan(spark, capsys):
    """Return a function that runs a query and returns its final adaptive (AQE) plan."""

    def run(df) -> str:
        df.collect()
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run


def test_inventory_cleaning_reads_one_file_without_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(DataFolder(spark, awkward_dir).views.inventory)
    assert "Exchange" not in plan
    assert "EqualTo(file_name,data_20250304_010000.csv)" in plan


def test_latest_file_selection_reads_only_file_paths(spark, awkward_dir, final_plan):
    plan = final_plan(queries.newest_file_per_folder(spark, awkward_dir))
    assert "ReadSchema: struct<file_path:string>" in plan


def test_decoding_uses_single_codegen_stage(spark, awkward_dir, final_plan):
    messages = DataFolder(spark, awkward_dir).table("gps_messages")
    plan = final_plan(decode_messages(messages, schemas.PING))
    *operators, scan = plan.removeprefix("== Physical Plan ==").strip().splitlines()
    assert all("*(1)" in line for line in operators) and "FileScan" in scan


def test_decoding_extracts_each_field_once(spark, awkward_dir, final_plan):
    messages = DataFolder(spark, awkward_dir).table("gps_messages")
    plan = final_plan(decode_messages(messages, schemas.PING))
    assert [plan.count(f'$["{name}"]') for name in schemas.PING.names] == [1, 1, 1, 1]


def test_orders_are_partially_deduplicated_before_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(DataFolder(spark, awkward_dir).views.orders)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_steps_use_two_shuffles_neither_keyed_by_courier_alone(
    spark, awkward_dir, final_plan
):
    plan = final_plan(DataFolder(spark, awkward_dir).views.steps)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys == ["courier_id, _block", "event_time, courier_id"]


@pytest.mark.parametrize(
    "query",
    [queries.courier_tracks, queries.courier_encounters, queries.delivery_routes],
)
def test_plan_branches_share_single_ping_scan(spark, awkward_dir, final_plan, query):
    assert final_plan(query(spark, awkward_dir)).count("gps_landed.parquet") == 1


def test_order_filter_uses_skew_join_for_hot_key(spark, many_tasks, final_plan):
    events = spark.range(60_000, numPartitions=8).select(
        F.least("id", F.lit(100)).alias("order_id"), F.xxhash64("id").alias("detail")
    )
    orders = cleaning.clean_orders(
        spark.range(200).selectExpr(
            "id AS order_id",
            "1 AS quantity",
            "'1' AS price",
            "'x' AS status",
            "'' AS order_ts",
        )
    )
    aqe_prefix = "spark.sql.adaptive"
    with (
        session_setting(
            spark, f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        session_setting(spark, f"{aqe_prefix}.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert "skew=true" in final_plan(cleaning.filter_known_orders(events, orders))


def test_streaming_order_join_spreads_hot_key_across_partitions(spark, many_tasks):
    events = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, id) AS order_id", "id AS ts"
    )
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        joined = with_listed_order(events, spark.range(29_000).toDF("order_id"))
        partition_counts = (
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 29_000 and max(sizes) <= 2 * sum(sizes) / 32


def test_partial_deduplication_preserves_all_distinct_rows(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr("if(id < 5, id, NULL) AS key")
    result = thin_copies(df).collect()
    assert len(result) < 20 and {row.key for row in result} == {0, 1, 2, 3, 4, None}


@pytest.mark.parametrize(
    ("hot_pings", "hot_events"), [(3000, 3), (9, 1000), (3000, 1000)]
)
def test_ping_event_join_balances_partitions_under_courier_skew(
    spark, many_tasks, hot_pings, hot_events
):
    def make_skewed_df(row_count: int, hot_key_rows: int, time_column: str):
        courier_id = (
            F.when(F.col("id") < hot_key_rows, -1)
            .otherwise(F.col("id") % 1000)
            .cast("string")
        )
        return spark.range(row_count).select(
            courier_id.alias("courier_id"), F.col("id").alias(time_column)
        )

    with session_setting(spark, "spark.sql.shuffle.partitions", "32"):
        pings = make_skewed_df(9000, hot_pings, "event_time")
        events = make_skewed_df(3000, hot_events, "ts")
        joined = cleaning.join_pings_with_events(pings, events)
        partition_counts = (
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == pings.join(events, "courier_id", "left").count()
    assert max(sizes) <= 4 * sum(sizes) / 32


def test_ping_event_join_partitions_scale_with_output_size(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PAIRS_PER_TASK", 1000, raising=False)
    pings = spark.range(6000).selectExpr(
        "string(id % 200) AS courier_id", "id AS event_time"
    )
    events = spark.range(1000).selectExpr("string(id % 200) AS courier_id", "id AS ts")
    joined = cleaning.join_pings_with_events(pings, events)
    partition_counts = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 30_000 and max(sizes) <= 2000


def test_status_transitions_repartition_after_order_join(
    spark, awkward_dir, many_tasks, final_plan
):
    plan = re.sub(
        r"#\d+L?", "", final_plan(queries.status_transitions(spark, awkward_dir))
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert {"order_id, status, ts", "order_id, _block"} <= set(shuffle_keys)
