"""Integration tests for batch jobs on the filesystem: ordering, reruns, failures and late files."""

import csv
import gzip
import json
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_sql_definition,
    as_multiset,
    run_sql_definition,
)
from waybill import schemas
from waybill.analytics import queries as reports
from waybill.data_folder import DataFolder
from waybill.files import Folder
from waybill.lake import Lake
from waybill.plans import (
    compaction,
    inventory_history,
    mart,
    order_history,
    queries,
    status_history,
)
from waybill.plans.curate import curate_all
from waybill.plans.early_events import EarlyEvents
from waybill.plans.refresh import refresh_from_sources
from waybill.sinks.tables import Table
from waybill.sources.landing import LandedTable

CURATION_JOBS = {
    "orders": "curate_orders",
    "inventory": "curate_inventory",
    "status": "curate_status_events",
    "gps": "curate_gps_events",
}


def land_as_csv(data_dir: str, lake: Lake, *datasets: str) -> None:
    """Write the landed tables as standalone CSV files, simulating output from external tools."""
    for dataset in datasets:
        rows_by_file = defaultdict(list)
        for row in pq.read_table(f"{data_dir}/{dataset}_landed.parquet").to_pylist():
            rows_by_file[row.pop("file_name")].append(row)
        landing_dir = Path(lake.folder("landing", dataset))
        landing_dir.mkdir(parents=True)
        for name, rows in rows_by_file.items():
            with open(landing_dir / name, "w", newline="") as file:
                csv.writer(file).writerows([rows[0], *(row.values() for row in rows)])


def select_snapshots(landing: LandedTable, snapshots) -> LandedTable:
    return LandedTable(landing.read([snapshot.file_name for snapshot in snapshots]))


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a runner that crashes a job after it writes its rows but before it commits them."""

    def simulate_crash(*_):
        raise OSError("made-up crash")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(Folder, "create", simulate_crash)
            job(*args)

    return run


def test_failure_stops_downstream_stages_and_rerun_completes(
    spark, sample_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    land_as_csv(sample_dir, lake, "orders", "inventory", "gps")
    with pytest.raises(FileNotFoundError):
        curate_all(lake.landing, lake.curated)
    assert [name for name in CURATION_JOBS if lake.curated(name).exists()] == [
        "orders",
        "inventory",
    ]

    land_as_csv(sample_dir, lake, "status")
    report = curate_all(lake.landing, lake.curated)
    assert as_multiset(report) == as_multiset(
        run_sql_definition("curate_all", sample_dir)
    )
    for dataset, name in CURATION_JOBS.items():
        assert_matches_sql_definition(lake.curated(dataset).read(), name, sample_dir)
    assert_matches_sql_definition(
        reports.courier_scorecard(spark, lake.root), "courier_scorecard", sample_dir
    )


def test_event_tables_are_written_sorted_nulls_first(
    spark, awkward_dir, tmp_path, many_tasks
):
    lake = Lake(spark, str(tmp_path), curated_format="parquet")
    curate_all(DataFolder(spark, awkward_dir).landing, lake.curated)
    sort_keys = {"status": ["order_id", "ts"], "gps": ["courier_id", "event_time"]}
    for dataset, keys in sort_keys.items():
        part_files = sorted(Path(lake.folder("curated", dataset)).glob("part-*"))
        rows = pa.concat_tables(
            pq.ParquetFile(part).read(keys) for part in part_files
        ).to_pylist()
        sort_values = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert len(part_files) > 1 and sort_values == sorted(sort_values)


def test_second_refresh_does_not_duplicate_messages(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    sources = data.table("orders_source"), data.table("inventory_docs")

    def refresh():
        report = refresh_from_sources(
            data.lake, *sources, data.topic("status"), data.topic("gps")
        )
        return report, [
            as_multiset(data.lake.curated(dataset).read())
            for dataset in schemas.DATASETS
        ]

    assert refresh() == refresh()


def test_refresh_writes_all_joined_pings_as_compressed_csv(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    sources = data.table("orders_source"), data.table("inventory_docs")
    *_, gps_report = refresh_from_sources(
        data.lake, *sources, data.topic("status"), data.topic("gps")
    )
    rows = []
    for part in Path(data.lake.folder("curated", "gps").removeprefix("file:")).glob(
        "part-*"
    ):
        with gzip.open(part, "rt", newline="") as file:
            rows += csv.DictReader(file)
    curated_gps = data.lake.curated("gps").read()
    assert (
        len(rows) == gps_report.rows_written == curated_gps.count()
        and list(rows[0]) == curated_gps.columns
    )


def test_status_files_load_exactly_once_regardless_of_batching(
    spark, awkward_dir, crash_before_commit, monkeypatch
):
    data = DataFolder(spark, awkward_dir)
    landing = data.landing("status")
    history = status_history.history_table(spark, data.output("h"))
    load = status_history.load_new_status_files
    assert load(select_snapshots(landing, landing.snapshots()[-1:]), history) == 1
    crash_before_commit(load, landing, history)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(history, "add", None)
        load(landing, history, files_per_load=2)
    assert [load(landing, history, files_per_load=4) for _ in range(2)] == [7, 0]
    assert_matches_sql_definition(history.read(), "load_new_status_files", awkward_dir)


def test_early_events_load_exactly_once_after_partial_failure(
    spark, awkward_dir, monkeypatch
):
    data = DataFolder(spark, awkward_dir)
    landing_tables = data.landing("orders"), data.landing("status")
    event_buffer = EarlyEvents(spark, data.output("early"))
    event_buffer.load(*landing_tables, until=datetime(2025, 3, 2, tzinfo=UTC))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(event_buffer.held, "replace", None)
        event_buffer.load(*landing_tables)
    assert_matches_sql_definition(
        event_buffer.read(), "hold_early_status_events", awkward_dir
    )
    event_buffer.load(*landing_tables)
    assert_matches_sql_definition(
        event_buffer.read(), "hold_early_status_events", awkward_dir
    )
    assert (
        event_buffer.held.read().count()
        == event_buffer.read().filter("outcome = 'held'").count()
        > 0
    )


def test_mart_is_not_published_when_orders_are_missing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    build_facts = mart._facts
    views = DataFolder(spark, awkward_dir).views
    monkeypatch.setattr(mart, "_facts", lambda *args: build_facts(*args).limit(3))
    with pytest.raises(ValueError, match="orders and value"):
        mart.load_delivery_mart(views, str(tmp_path / "mart"))
    assert not (tmp_path / "mart").exists()


def test_snapshot_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, crash_before_commit
):
    data = DataFolder(spark, awkward_dir)
    landing = data.landing("orders")
    target = Table(spark, data.output("current"))
    first, second, third, fourth = landing.snapshots()
    order_history.upsert_snapshot(landing, second, target)
    rows_before_crash = as_multiset(target.read())
    crash_before_commit(order_history.upsert_snapshot, landing, fourth, target)
    assert as_multiset(target.read()) == rows_before_crash
    for snapshot in (fourth, first, second, third, fourth):
        order_history.upsert_snapshot(landing, snapshot, target)
    assert_matches_sql_definition(target.read(), "upsert_orders", awkward_dir)


STOCK_JOBS = {
    "stock_positions": (
        inventory_history.positions_table,
        inventory_history.load_stock_positions,
    ),
    "stock_history": (
        inventory_history.versions_table,
        inventory_history.merge_stock_history,
    ),
}
# Each string lists the indices of the snapshots in the landing area for one run.
ARRIVAL_SCENARIOS = {
    "replayed": ["0", "01", "01", "0123"],
    "late": ["013", "0123"],
    "expiring": ["01", "123"],
}


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
@pytest.mark.parametrize("name", STOCK_JOBS)
def test_stock_tables_are_independent_of_snapshot_arrival_pattern(
    spark, awkward_dir, name, arrivals
):
    data, (open_table, load) = DataFolder(spark, awkward_dir), STOCK_JOBS[name]
    landing = data.landing("inventory")
    table = open_table(spark, data.output(name))
    snapshots = landing.snapshots()
    for snapshot_indices in ARRIVAL_SCENARIOS[arrivals]:
        load(
            select_snapshots(
                landing, [snapshots[int(index)] for index in snapshot_indices]
            ),
            table,
        )
    assert_matches_sql_definition(table.read(), name, awkward_dir)
    with pytest.raises(FileNotFoundError):
        load(select_snapshots(landing, snapshots[:1]), table)


def test_compaction_writes_one_file_per_date_and_overwrites_on_rerun(
    spark, sample_dir, tmp_path
):
    table = compaction.pings_by_date_table(spark, str(tmp_path))
    for _ in range(2):
        compaction.compact_gps_files(
            DataFolder(spark, sample_dir).table("csv_files"), table
        )
    assert_matches_sql_definition(table.read(), "compact_gps_files", sample_dir)
    assert (
        len(table.read().inputFiles())
        == table.read().select("event_date").distinct().count()
    )


def test_published_pings_match_wire_format(spark, data_dir):
    published = queries.publish_gps_messages(spark, data_dir)
    assert_matches_sql_definition(
        published.drop("payload"), "published_ping_fields", data_dir
    )
    for payload, *values in published.collect():
        assert list(json.loads(payload).items()) == list(
            zip(schemas.PING.names, values)
        )
