"""Check that queries match their SQL definitions and use scalable physical plans."""

import pytest

from tests.comparing import assert_matches_sql_definition
from waybill.catalog import QUERIES
from waybill.definitions import list_definition_names
from waybill.session import session_setting

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]
JOB_NAMES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("curate_", "land_", "snapshot_", "refresh_"))
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_landing_and_curation_handle_nulls_and_duplicates(spark, odd_dir, name):
    assert_matches_sql_definition(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("order_timeline", ["order_id", "ts"]),
        ("courier_track", ["courier_id", "event_time"]),
    ],
)
def test_timelines_and_tracks_are_sorted_nulls_first(
    spark, awkward_dir, many_tasks, name, keys
):
    rows = QUERIES[name](spark, awkward_dir).collect()
    sort_keys = [[(row[key] is not None, row[key]) for key in keys] for row in rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name, capsys):
    # Disable automatic broadcast joins so small tables use the same join strategies as large ones.
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql_definition(result_df, name, data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
