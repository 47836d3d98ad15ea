"""Audits of landed and uploaded files: manifests, schema drift and type inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import csv_text, numbers, times
from waybill.functions.json_values import json_type
from waybill.operators.decoding import parse_json_objects
from waybill.operators.rows import union_with_label
from waybill.sources.uploads import split_files


def build_landing_manifest(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """List each dataset's files with timestamp, row count, newest-file flag and snapshot number."""
    file_time = F.col("file_time")
    # Rows are aggregated first, so these windows only process one row per file.
    window = Window.partitionBy("dataset")
    by_time = window.orderBy(file_time.asc_nulls_last())
    by_time_and_name = window.orderBy(file_time.asc_nulls_last(), "file_name")
    is_newest = (
        F.row_number().over(window.orderBy(file_time.desc_nulls_last(), "file_name"))
        == 1
    )
    is_snapshot = file_time.isNotNull() & ~F.lag(file_time).over(
        by_time_and_name
    ).eqNullSafe(file_time)
    return (
        union_with_label(
            {name: df.select("file_name") for name, df in datasets.items()}, "dataset"
        )
        .groupBy("dataset", "file_name")
        .agg(
            times.file_time("file_name").alias("file_time"),
            F.count("*").alias("row_count"),
        )
        .withColumn("is_newest", is_newest)
        .withColumn("snapshot_no", F.when(is_snapshot, F.dense_rank().over(by_time)))
    )


def get_latest_file_per_folder(uploads: DataFrame) -> DataFrame:
    """Return the latest CSV file in each folder, using only the timestamp in its base name."""
    path = F.col("file_path")
    file_name = F.substring_index(path, "/", -1)
    folder = F.left(path, F.length(path) - F.length(file_name) - 1)
    sort_key = F.struct(
        F.isnull("file_time"), -F.unix_seconds("file_time"), path, "file_time"
    )
    return (
        uploads.filter(path.endswith(".csv"))
        .withColumn("file_time", times.file_time(file_name))
        .groupBy(folder.alias("folder"))
        .agg(F.min(sort_key).alias("newest"), F.count("*").alias("candidates"))
        .select("folder", "newest.file_path", "newest.file_time", "candidates")
    )


def detect_header_drift(uploads: DataFrame) -> DataFrame:
    """Compare each distinct CSV header to its schema and flag whether positional reads are safe."""
    dataset = F.split_part("file_path", F.lit("/"), F.lit(2))
    is_dataset_csv = F.col("file_path").endswith(".csv") & dataset.isin(
        *schemas.DATASETS
    )
    columns_by_dataset = F.map_from_arrays(
        F.lit(list(schemas.DATASETS)),
        F.lit([schema.names for schema in schemas.DATASETS.values()]),
    )
    expected = columns_by_dataset[F.col("dataset")]
    actual = F.split("header", ",")
    return (
        uploads.filter(is_dataset_csv & (F.col("body") != ""))
        .groupBy(dataset.alias("dataset"), csv_text.first_line("body").alias("header"))
        .agg(F.count("*").alias("files"), F.min("file_path").alias("first_path"))
        .withColumns(
            {
                "missing_columns": F.size(F.array_except(expected, actual)),
                "extra_columns": F.size(
                    F.filter(actual, lambda c: ~F.array_contains(expected, c))
                ),
                "safe_by_position": F.slice(actual, 1, F.size(expected)) == expected,
            }
        )
    )


def infer_column_types(uploads: DataFrame, dataset: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    value = F.col("value")
    integer_text = F.when(value.rlike(numbers.INTEGER_PATTERN), value)
    type_checks = {
        "int": integer_text.try_cast("int").isNotNull(),
        "bigint": integer_text.try_cast("bigint").isNotNull(),
        "double": value.rlike(numbers.NUMBER_PATTERN),
        "timestamp": times.lenient_time(value).isNotNull(),
        "boolean": value.rlike(r"\A(?i:true|false)\z"),
    }
    value_count = F.count(value)
    candidates = (
        F.when((value_count > 0) & (F.count_if(c) == value_count), t)
        for t, c in type_checks.items()
    )
    inferred_type = F.coalesce(*candidates, F.lit("string"))
    return (
        split_files(uploads, dataset)
        .withColumn("record", F.explode_outer("records"))
        .withColumn("fields", csv_text.fields("record"))
        .select(
            "file_path",
            "fields",
            F.posexplode("header").alias("position", "column_name"),
        )
        .withColumn("value", csv_text.unquote_field(F.get("fields", "position")))
        .groupBy("file_path", (F.col("position") + 1).alias("column_no"), "column_name")
        .agg(inferred_type.alias("inferred_type"), value_count.alias("filled"))
    )


def profile_json_fields(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count top-level fields by name and JSON type in each dataset's single ``payload`` column."""
    parsed = {
        dataset: parse_json_objects(df, "payload") for dataset, df in datasets.items()
    }
    return (
        union_with_label(parsed, "dataset")
        .select("dataset", F.explode("fields").alias("field_name", "value"))
        .groupBy("dataset", "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("records"))
    )
