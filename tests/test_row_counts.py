"""Tests that job report row counts are exact and need no extra scan. All data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waybill import schemas
from waybill.data_folder import DataFolder
from waybill.operators.rows import create_small_table
from waybill.plans.curate import curate_all
from waybill.plans.refresh import refresh_from_sources
from waybill.session import observe_row_count
from waybill.sources.landing import LandedTable


def tallied(rows):
    """Return the DataFrame and an accumulator that counts the rows Spark reads from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


class RowCountingLanding(LandedTable):
    def read(self, names=None):
        df, self.tally = tallied(super().read(names))
        return df


def test_refresh_scans_each_source_once_and_recounts_on_rerun(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    run_time = datetime(2025, 3, 1)
    topics = data.topic("status"), data.topic("gps")
    tables = [data.table("orders_source"), data.table("inventory_docs")]
    for sources in (tables, [table.union(table) for table in tables]):
        instrumented_sources, accumulators = zip(*map(tallied, sources))
        report = refresh_from_sources(
            data.lake, *instrumented_sources, *topics, run_time
        )
        expected_counts = [source.count() for source in sources]
        assert [stage.rows_source for stage in report[:2]] == expected_counts
        assert [accumulator.value for accumulator in accumulators] == expected_counts


def test_curation_counts_landed_rows_without_extra_scan(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    landings = {
        name: RowCountingLanding(data.table(f"{name}_landed"))
        for name in schemas.DATASETS
    }
    max_scans = {"orders": 1, "inventory": 1, "status": 2, "gps": 2}
    for stage in curate_all(landings.get, data.lake.curated, all_event_files=True):
        scans = landings[stage.dataset].tally.value / stage.rows_loaded
        assert 1 <= scans <= max_scans[stage.dataset]


@pytest.mark.parametrize("size", [0, 3])
@pytest.mark.parametrize("as_if_large", [False, True])
def test_duplicate_null_rows_count_as_loaded_even_when_dropped(
    spark, request, size, as_if_large
):
    def make_landing(dataset: str) -> LandedTable:
        df = create_small_table(spark, [()] * size, schemas.DATASETS[dataset].toDDL())
        table = LandedTable(df.repartition(2).withColumn("file_name", F.lit("a.csv")))
        table.newest = lambda: "a.csv"
        return table

    if as_if_large:
        request.getfixturevalue("many_tasks")
    report = curate_all(make_landing, DataFolder(spark, "").lake.curated)
    assert [stage.rows_loaded for stage in report] == [size] * 4
    assert [stage.rows_written for stage in report] == [0, size, 0, 0]


@pytest.mark.parametrize("kept", ["true", "id < 1000 OR id % 1000 = 0", "id % 2 = 2"])
def test_partitions_rescanned_by_sort_are_counted_once(spark, kept):
    df = spark.range(20_000, numPartitions=20).filter(kept)
    observed_df, get_row_count = observe_row_count(df)
    assert len(observed_df.orderBy(-F.col("id")).collect()) == get_row_count()
