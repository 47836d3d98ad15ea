"""Incremental loading of status files into a deduplicated history table."""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.plans.cleaning import normalise_events
from waybill.sinks.ledger import iter_pending_loads
from waybill.sinks.tables import Table
from waybill.sources.landing import Landing

log = logging.getLogger(__name__)

EVENT_COLUMNS = schemas.STATUS_EVENT.names
HISTORY_SCHEMA = "order_id long, courier_id string, status string, ts timestamp, copies long, first_file string"


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of distinct events, each with its source row count and minimum file name."""
    return Table(
        spark,
        path,
        keys=EVENT_COLUMNS,
        merge=_merge_aggregates(),
        schema=HISTORY_SCHEMA,
    )


def _merge_aggregates() -> list[Column]:
    return [F.sum("copies").alias("copies"), F.min("first_file").alias("first_file")]


def load_new_status_files(
    landing: Landing, history: Table, files_per_load: int = 10_000
) -> int:
    """Merge all unprocessed files into the history table and return the number of files loaded.

    Each load of up to ``files_per_load`` files is committed separately, and the next is determined
    from stored state, so rerunning after an interruption does not double-count rows.
    """
    files_loaded = 0
    for file_names, load_no in iter_pending_loads(
        landing.files(), history, files_per_load
    ):
        events = (
            normalise_events(landing.read(file_names))
            .dropna(subset=["order_id", "ts"])
            .withColumns({"copies": F.lit(1), "first_file": F.col("file_name")})
            .groupBy(*EVENT_COLUMNS)
            .agg(*_merge_aggregates())
        )
        rows_upserted = history.add(events, load_no=load_no)
        log.info(
            "Loaded %d files, which added or repeated %d events",
            len(file_names),
            rows_upserted,
        )
        files_loaded += len(file_names)
    return files_loaded
