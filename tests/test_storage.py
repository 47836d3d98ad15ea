"""Tests for landing folders, snapshots, table storage and database reads."""

import logging
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import as_multiset
from waybill import schemas
from waybill.files import Folder
from waybill.operators.rows import create_small_table
from waybill.plans import extract
from waybill.session import session_setting
from waybill.sinks.curated import CuratedFolder
from waybill.sinks.snapshots import write_snapshot
from waybill.sinks.tables import Table
from waybill.sources.databases import read_documents, read_relational_table
from waybill.sources.landing import CsvFolder, csv_landing

# Synthetic strings that exercise CSV writer edge cases.
EDGE_CASE_TEXTS = [
    " x ",
    'a,"b"',
    '"',
    "a\r\nb",
    "\n",
    "c\\",
    '\\"',
    "NULL",
    "#1",
    "é茶",
    "\0",
    "﻿x",
]


def write_files(folder, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("made-up failure")).isNull())


def test_latest_file_has_max_valid_timestamp(spark, tmp_path):
    suffixes = [
        "20240101_000000",
        "20240102_000000",
        "20240102_000000_copy",
        "20241399_000000",
        "x",
    ]
    names = [f"k_{suffix}.csv" for suffix in suffixes]
    ignored = [
        "sub/k_20250101_000000.csv",
        "k_20250101_000000.csv.tmp",
        "k_20260101_000000.csv/p",
    ]
    folder = write_files(
        tmp_path / "20300101_000000", dict.fromkeys(names + ignored, "a\n1\n")
    )
    landing = CsvFolder(spark, folder)
    assert landing.newest() == names[1]
    assert [snapshot.file_name for snapshot in landing.snapshots()] == names[:2]
    assert as_multiset(landing.read()) == as_multiset((1, name) for name in names)


def test_latest_file_raises_if_none_and_accepts_single_file_without_timestamp(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        CsvFolder(spark, str(tmp_path)).newest()
    assert CsvFolder(spark, write_files(tmp_path, {"k.csv": ""})).newest() == "k.csv"


def test_csv_columns_are_mapped_by_header_per_file(spark, tmp_path):
    files = {
        "a.csv": "﻿courier_id,lat,lon,ts\nK1,1.5,north,t\n",
        "b [1]+%.csv": 'TS,ts,lon,courier_id\r\nx,"say ""t"", twice",2\r\n',
        "empty.csv": "",
    }
    df = csv_landing(spark, "gps", write_files(tmp_path, files)).read()
    expected = [
        ("K1", 1.5, None, "t", "a.csv"),
        (None, None, 2.0, 'say "t", twice', "b [1]+%.csv"),
    ]
    assert as_multiset(df) == as_multiset(expected)


@pytest.mark.parametrize("split_bytes", [700, 10**6])
@pytest.mark.parametrize(
    "notes", [['a, "b"', " "], ["a\rb", "c\r"], [*EDGE_CASE_TEXTS, 'a\n"b",\n\nc']]
)
def test_csv_records_are_independent_of_split_size(
    spark, tmp_path, many_tasks, notes, split_bytes
):
    sizes = ['12" pan', " large ", None]
    records = [(n, sizes[n % 3], notes[n % len(notes)]) for n in range(500)]
    line_endings = ["\n", "\r\n", "\n", "\r\n\r\n", "\n \n"]
    text = "\ufeff\r\n\nid,size,note\r\n" + "".join(
        f'{n},{size or ""},"{note.replace('"', '""')}"{line_endings[n % 5]}'
        for n, size, note in records
    )
    folder = write_files(tmp_path, {"a.csv": text + "500"})
    schema = StructType.fromDDL("id long, size string, note string")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        df = CsvFolder(spark, folder, schema).read_all()
        assert as_multiset(df) == as_multiset([*records, (500, None, None)])
        assert df.rdd.getNumPartitions() > 1 or split_bytes > 700


def test_order_files_preserve_integer_ids_price_strings_and_extra_columns(
    spark, tmp_path
):
    header = "order_id,price,weight.kg,gift,code,Price\n"
    body = "9007199254740993.0,1.50,0.5,TRUE,1,a\n9007199254740992.0,,2,false,x\nn/a\n"
    folder = write_files(tmp_path, {"a.csv": header + body})
    orders = csv_landing(spark, "orders", folder).read_all()
    assert orders.columns == [
        *schemas.ORDER.names,
        "weight.kg",
        "gift",
        "code",
        "Price_2",
    ]
    assert as_multiset(
        orders.select("order_id", "price", "`weight.kg`", "gift", "code")
    ) == as_multiset(
        [
            (2**53 + 1, "1.50", 0.5, True, "1"),
            (2**53, None, 2.0, False, "x"),
            (None,) * 5,
        ]
    )


def test_read_planning_opens_one_file_per_distinct_header(spark, tmp_path, monkeypatch):
    files = {
        f"{n}.csv": f"lat,lon\n{n},0\n" if n % 2 else f"lon,lat\n0,{n}\n"
        for n in range(400)
    }
    calls, original_lines = [], Folder.lines
    monkeypatch.setattr(
        Folder, "lines", lambda *args: calls.append(args) or original_lines(*args)
    )
    df = csv_landing(spark, "gps", write_files(tmp_path, files)).read()
    assert len(calls) == 2
    assert as_multiset(df.select("lat", "file_name")) == as_multiset(enumerate(files))


def test_snapshot_round_trips_all_values_except_empty_strings(spark, tmp_path):
    df = create_small_table(
        spark, [(t, t) for t in [*EDGE_CASE_TEXTS, "", None]], "a string, b string"
    )
    run_time = datetime(2025, 3, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    snapshot = extract.snapshot_orders(df, str(tmp_path), run_time)
    assert snapshot[:2] == ("orders_data_20250301_000000.csv", len(EDGE_CASE_TEXTS) + 2)
    assert snapshot.preview.count() == 5
    read_back = CsvFolder(spark, str(tmp_path), df.schema).read_newest()
    assert as_multiset(read_back) == as_multiset(
        (t, t) for t in [*EDGE_CASE_TEXTS, None, None]
    )


def test_incomplete_snapshot_is_ignored_and_complete_snapshot_is_not_overwritten(
    spark, tmp_path
):
    folder = str(tmp_path)
    landing = CsvFolder(spark, str(tmp_path))
    write_snapshot(spark.range(1), folder, "k_20240101_000000")
    write_files(tmp_path, {"k_20240102_000000.csv/part-0.csv": "id\n7\n"})
    assert landing.read_newest().count() == 1
    for size in (2, 3):
        assert write_snapshot(spark.range(size), folder, "k_20240102_000000")[1] == 2
    assert as_multiset(landing.read_newest()) == as_multiset([(0,), (1,)])
    assert landing.files().count() == 2


def test_empty_collection_logs_warning_and_writes_header(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        name = extract.snapshot_inventory(
            create_small_table(spark, [], "doc string"), str(tmp_path)
        )[0]
    assert "is empty" in caplog.text
    parts = [part.read_text() for part in (tmp_path / name).glob("*.csv")]
    assert parts == [",".join(schemas.INVENTORY.names) + "\n"]


@pytest.mark.parametrize(
    ("documents", "text"),
    [
        (['{"sku": 1}', "{}"], '"sku"\n"1"\n""\n'),
        (
            ['{\n "Name": [1.0, "a b"],\n "name": 1.50\n}'],
            'name,Name\n1.50,"[1.0,""a b""]"\n',
        ),
    ],
)
def test_document_snapshot_preserves_original_keys_and_literals(
    spark, tmp_path, documents, text
):
    collection = create_small_table(spark, zip(documents), "doc string").coalesce(1)
    snapshot = extract.snapshot_inventory(collection, str(tmp_path))
    assert [
        part.read_text() for part in (tmp_path / snapshot.file_name).glob("*.csv")
    ] == [text]
    read_back = csv_landing(spark, "inventory", str(tmp_path)).read()
    assert (
        snapshot.row_count
        == snapshot.preview.count()
        == read_back.count()
        == len(documents)
    )
    extract.flatten_documents(collection).write.parquet(str(tmp_path / "flat"))


def test_read_documents_serializes_tabular_source_to_json(spark, tmp_path):
    path = write_files(tmp_path, {"a.json": '{"a": 1}\n{"b": [2]}\n'})
    documents = read_documents(spark, "json", {"path": path})
    assert as_multiset(documents) == as_multiset(
        [('{"a":1,"b":null}',), ('{"a":null,"b":[2]}',)]
    )


@pytest.mark.parametrize("size", [0, 50])
def test_partitioned_jdbc_read_returns_all_rows(spark, tmp_path, size):
    # Derby runs embedded in the test JVM, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:orders{size};create=true"
    values = [
        (None if n < 3 else n**3, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)])
        for n in range(size)
    ]
    create_small_table(spark, values, "ORDER_ID long, NOTE string").write.jdbc(
        url, "orders"
    )
    df = read_relational_table(
        spark, url, "orders", split_column="ORDER_ID", connections=4
    )
    assert as_multiset(df) == as_multiset(values)
    assert df.rdd.getNumPartitions() == (4 if size else 1)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_curated_folder_contains_only_last_successful_overwrite(
    spark, tmp_path, file_format
):
    path = str(tmp_path / "orders")
    timestamp = datetime(2025, 3, 1, 0, 0, 0, 1)
    table = CuratedFolder(spark, path, file_format)
    values = [(text, timestamp) for text in [*EDGE_CASE_TEXTS, ""]] + [(None, None)]
    assert table.replace(
        create_small_table(spark, values, "text string, at timestamp")
    ) == len(values)
    with pytest.raises(PySparkException):
        table.replace(inject_failure(spark.range(5)))
    assert as_multiset(table.read()) == as_multiset(values)
    table.replace(spark.range(3))
    assert (
        spark.read.load(
            path, file_format, header=True, recursiveFileLookup=True
        ).count()
        == 3
    )


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(2), step=1, kept=True)
    with pytest.raises(PySparkException):
        table.replace(inject_failure(spark.range(5)), step=2)
    assert (table.read().count(), table.notes()) == (2, {"step": 1, "kept": True})
    table.add(spark.range(3), step=3)
    assert (table.read().count(), table.row_count()) == (5, 5)
    assert table.notes() == {"step": 3, "kept": True}


def test_writer_sees_commits_from_other_writers(spark, tmp_path):
    writer_a, writer_b = (
        Table(spark, str(tmp_path / "odd [name] %41")) for _ in range(2)
    )
    for table in (writer_a, writer_b, writer_a):
        table.add(spark.range(2))
    assert writer_a.read().count() == writer_b.read().count() == 6


def test_upserts_keep_latest_row_per_key_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["key"])
    table.MIN_ADDITIONS = 2
    for step in range(4):
        table.add(
            create_small_table(
                spark, [(None, step), (step, step)], "key int, value int"
            ),
            step=step,
        )
    assert as_multiset(table.read()) == as_multiset(
        [(None, 3), (0, 0), (1, 1), (2, 2), (3, 3)]
    )
    assert (len(table.superseded()), table.notes()) == (3, {"step": 3})


def test_single_partition_curated_output_is_read_in_parallel(spark, tmp_path):
    table = CuratedFolder(spark, str(tmp_path / "notes"))
    table.replace(
        spark.range(750_000, numPartitions=1).withColumn("note", F.lit("two\nlines"))
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        intact_df = table.read().filter(F.col("note") == "two\nlines")
        partition_counts = (
            intact_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 750_000 and max(sizes) <= 250_000
