"""Read and write timestamped CSV snapshots in a landing folder."""

import itertools
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    Folder,
    literal_path,
)
from waybill.session import configure

log = logging.getLogger(__name__)


def format_timestamp(time: datetime | None = None) -> str:
    """Format ``time`` (default: now) as a UTC timestamp. Naive datetimes are treated as UTC."""
    time = time or datetime.now(UTC)
    return f"{time.astimezone(UTC) if time.tzinfo else time:%Y%m%d_%H%M%S}"


def write_snapshot(
    df: DataFrame, path: str, stem: str, header: Sequence[str] | None = None
) -> tuple[str, int]:
    """Write ``df`` as ``<stem>.csv`` and return the snapshot name and row count.

    A snapshot is a folder of part files written in parallel, which readers ignore until it is
    complete. An existing complete snapshot with the same stem is reused, so reruns are idempotent.
    A retry after an incomplete write gets a numbered suffix. ``header`` overrides the column
    names and, unlike them, may contain names that differ only in case.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    candidates = (
        f"{stem}.csv" if n == 1 else f"{stem}_try{n}.csv" for n in itertools.count(1)
    )
    name = next(
        name
        for name in candidates
        if not folder.exists(name) or folder.is_finished(name)
    )
    if folder.exists(name):
        log.info("%s has already landed", folder / name)
        return name, read_snapshot(spark, folder / name, df.schema).count()

    if header is not None and list(header) != df.columns:
        df = _in_case_sensitive_session(df).toDF(*header)
    observation = Observation()
    # Quote single-column output; otherwise an empty row becomes a blank line, which readers skip.
    options = {
        **CSV_WRITE_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
        "emptyValue": "",
        "quoteAll": len(df.columns) == 1,
    }
    df.observe(observation, F.count("*").alias("rows")).write.options(**options).csv(
        folder / name
    )
    log.info("Landed %d rows in %s", observation.get["rows"], folder / name)
    return name, observation.get["rows"]


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot written by ``write_snapshot`` using the given schema."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(literal_path(path), schema)


def _in_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return ``df`` in an isolated case-sensitive session, so concurrent jobs are unaffected."""
    spark = df.sparkSession
    view_name = f"snapshot_{uuid.uuid4().hex}"
    isolated_session = configure(spark.newSession())
    isolated_session.conf.set("spark.sql.caseSensitive", "true")
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
