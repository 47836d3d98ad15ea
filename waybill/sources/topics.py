"""Read message topics as streams of ``message_id``, ``publish_time`` and ``payload``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas
from waybill.files import literal_path

# SQL expressions for the message ID, publish time and payload, by connector.
MESSAGE_COLUMNS = {
    "kafka": ("shiftleft(bigint(partition), 48) + offset", "timestamp", "value"),
    "pubsublite": (
        "shiftleft(bigint(partition), 48) + offset",
        "publish_timestamp",
        "data",
    ),
    # Relies only on the payload, so identical payloads are treated as redeliveries.
    "pubsub": ("xxhash64(data)", "current_timestamp()", "data"),
    # Lines have no ID, so identical lines within a file are treated as redeliveries.
    "text": (
        "xxhash64(_metadata.file_path, value)",
        "_metadata.file_modification_time",
        "value",
    ),
}


def read_topic(
    spark: SparkSession,
    connector: str,
    options: Mapping[str, str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stream a topic through any Spark connector; ``options`` holds the address and credentials.

    For a connector not listed in ``MESSAGE_COLUMNS``, pass its three expressions in ``columns``.
    """
    if columns is None and connector not in MESSAGE_COLUMNS:
        raise ValueError(
            f"Say which columns of {connector} hold the id, the time and the payload"
        )
    stream = spark.readStream.format(connector).options(**options).load()
    return message_rows(stream, columns or MESSAGE_COLUMNS[connector])


def message_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map connector records to the message schema using the ID, time and payload expressions."""
    return records.selectExpr(
        *(
            f"CAST({expression} AS {field.dataType.simpleString()}) AS {field.name}"
            for expression, field in zip(columns, schemas.MESSAGE, strict=True)
        )
    )


def read_archived_topic(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic archived as one Parquet file or as a growing folder of them."""
    reader = spark.readStream.schema(schemas.MESSAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only as a glob, so build an exact-match one.
    parent, slash, name = literal_path(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
