"""Read the many small CSV files uploaded by depots as rows of ``file_path`` and ``body``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.files import Folder, literal_path
from waybill.functions import csv_text
from waybill.functions.numbers import parse_as_type
from waybill.operators.rows import with_columns_evaluated_once


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all non-empty files under ``root``, with paths relative to it."""
    files = spark.read.load(literal_path(root), "binaryFile", recursiveFileLookup=True)
    relative_path = F.substr(
        "path", F.lit(len(Folder(spark, root).qualified_path()) + 2)
    )
    return files.select(relative_path, F.col("content").cast("string")).toDF(
        "file_path", "body"
    )


def split_files(uploads: DataFrame, dataset: str) -> DataFrame:
    """Split each non-empty CSV file of a dataset into ``header`` names and unparsed ``records``."""
    path = F.col("file_path")
    files = uploads.filter(path.contains(f"/{dataset}/") & path.endswith(".csv"))
    lines = F.col("lines")
    header = F.transform(
        csv_text.fields(F.get(lines, 0)),
        lambda name: F.coalesce(csv_text.unquote_field(name), F.lit("")),
    )
    return (
        with_columns_evaluated_once(files, lines=csv_text.records("body"))
        .filter(F.size(lines) > 0)
        .select(
            path,
            header.alias("header"),
            F.slice(lines, 2, F.size(lines)).alias("records"),
        )
    )


def parse_uploads(uploads: DataFrame, dataset: str, schema: StructType) -> DataFrame:
    """Parse a dataset's files into typed rows, matching columns against each file's header.

    Missing columns, missing trailing fields and unparseable values become null. Does not shuffle.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in schema.names)
    )
    raw_columns = {
        name: csv_text.unquote_field(F.get("fields", F.col("positions")[index] - 1))
        for index, name in enumerate(schema.names)
    }
    records = (
        split_files(uploads, dataset)
        .select("file_path", positions.alias("positions"), "records")
        .withColumn("record", F.explode("records"))
        .withColumn("fields", csv_text.fields("record"))
        .withColumns(raw_columns)
    )
    typed_columns = {
        field.name: parse_as_type(F.col(field.name), field.dataType) for field in schema
    }
    return with_columns_evaluated_once(records, **typed_columns).select(
        "file_path", *schema.names
    )
