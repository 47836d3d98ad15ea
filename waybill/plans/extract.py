"""Snapshot extraction for the order table and the inventory collection."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.decoding import with_parsed_json
from waybill.operators.ragged import (
    deduplicate_column_names,
    collect_field_names,
    raw_json_fields,
)
from waybill.session import materialize
from waybill.sinks.snapshots import read_snapshot, format_timestamp, write_snapshot

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
STORE_ID_FIELD = "_id"


class ExtractResult(NamedTuple):
    """Result of a snapshot extract. ``preview`` holds the first few rows."""

    file_name: str
    row_count: int
    preview: DataFrame


def snapshot_orders(
    orders: DataFrame, folder: str, run_time: datetime | None = None
) -> ExtractResult:
    """Write a full, unmodified snapshot of the order table, retaining older snapshots.

    Use ``sources.databases.read_relational_table`` to read the source table.
    """
    return _land_snapshot(orders, folder, f"orders_data_{format_timestamp(run_time)}")


def snapshot_inventory(
    documents: DataFrame, folder: str, run_time: datetime | None = None
) -> ExtractResult:
    """Write a flattened snapshot of the inventory documents, retaining older snapshots.

    Use ``sources.databases.read_documents`` to read the source documents.
    """
    flattened_df, keys = _flatten_with_keys(documents)
    return _land_snapshot(
        flattened_df, folder, f"inventory_data_{format_timestamp(run_time)}", keys
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten ``doc`` into one string column per top-level key, excluding the store's ``_id``.

    Values keep their raw text and nested values remain JSON. Documents that are not JSON objects
    are dropped. Keys that differ only in case get a numeric suffix: ``name``, ``Name_2``.
    """
    return _flatten_with_keys(documents)[0]


def _flatten_with_keys(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the flattened DataFrame and the JSON key of each column.

    Falls back to the inventory schema's fields if no keys are found.
    """
    is_object = F.col("json").isNotNull() & F.col("doc").rlike(r"\A\s*\{")
    valid_df = with_parsed_json(documents.select("doc"), F.col("doc"), "json").filter(
        is_object
    )
    fields_df = materialize(
        valid_df.select(raw_json_fields(F.col("doc")).alias("fields"))
    )
    schema_keys = schemas.INVENTORY.names
    doc_keys = collect_field_names(fields_df, "fields") - {STORE_ID_FIELD} or set(
        schema_keys
    )
    keys = [k for k in schema_keys if k in doc_keys] + sorted(
        doc_keys.difference(schema_keys)
    )
    values = (F.try_element_at("fields", F.lit(key)) for key in keys)
    return fields_df.select(*values).toDF(*deduplicate_column_names(keys)), keys


def _land_snapshot(
    df: DataFrame, folder: str, stem: str, header: list[str] | None = None
) -> ExtractResult:
    name, row_count = write_snapshot(df, folder, stem, header)
    if row_count == 0:
        log.warning("The source of %s is empty; the snapshot holds only a header", name)
    preview_df = read_snapshot(df.sparkSession, f"{folder}/{name}", df.schema).limit(
        PREVIEW_ROWS
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "First rows of %s:\n%s", name, "\n".join(map(str, preview_df.collect()))
        )
    return ExtractResult(name, row_count, preview_df)
