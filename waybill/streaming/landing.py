"""Ingest raw messages without cleaning, and quarantine those that cannot be decoded."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import schemas
from waybill.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, Folder
from waybill.functions import times
from waybill.lake import Lake
from waybill.operators.decoding import decode_messages
from waybill.operators.ragged import (
    deduplicate_column_names,
    collect_field_names,
    raw_json_fields,
)
from waybill.operators.rows import union_by_name
from waybill.operators.skew import thin_copies
from waybill.session import cached
from waybill.sinks.snapshots import write_snapshot
from waybill.sinks.tables import Table
from waybill.streaming import runs
from waybill.streaming.runs import StreamRun

log = logging.getLogger(__name__)

APPEND_INTERVAL_S = 10
SHORT_RUN_DURATION_S = 30
SHORT_RUN_INTERVAL_S = 10
# GPS devices add custom fields, whereas status events have a fixed schema.
DYNAMIC_SCHEMA_TOPICS = {"gps"}
QUARANTINE_SCHEMA = "topic string, message_id long, publish_time timestamp, reason string, payload binary"


@dataclass
class Landed:
    """Counts of accepted and rejected messages for one run."""

    accepted: int = 0
    rejected: int = 0


def parse_pings(messages: DataFrame) -> DataFrame:
    """Decode GPS messages with a leniently parsed ``event_time``; invalid ones become null rows."""
    pings = decode_messages(messages, schemas.PING).select(*schemas.PING.names)
    return pings.withColumn("event_time", times.lenient_time(F.col("ts")))


def ingest_gps_stream(messages: DataFrame, folder: str, run: StreamRun) -> DataFrame:
    """Append one CSV row per GPS message, valid or not, and return the folder's rows."""
    return append_csv(parse_pings(messages), folder, run)


def append_csv(df: DataFrame, folder: str, run: StreamRun) -> DataFrame:
    """Append a stream to a CSV folder exactly once, and return the folder's rows when it ends."""
    run.execute(
        df.writeStream.format("csv").options(path=folder, **CSV_WRITE_OPTIONS),
        APPEND_INTERVAL_S,
    )
    return (
        df.sparkSession.read.options(**CSV_READ_OPTIONS).schema(df.schema).csv(folder)
    )


def land_messages(
    messages: DataFrame, topic: str, lake: Lake, run: StreamRun
) -> Landed:
    """Land the ``status`` or ``gps`` topic as one timestamped CSV file per trigger interval.

    Each file has the declared columns; GPS files also get a column for each undeclared key in
    their messages. Rejected messages are quarantined, and no file is written for an interval
    without accepted messages.
    """
    schema = schemas.DATASETS[topic]
    folder = lake.folder("landing", topic)
    totals = Landed()
    quarantine = quarantine_table(lake.spark, lake.folder("quarantine", topic))
    counts_folder = _get_batch_counts_folder(lake.spark, run)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            message_count, rejected_count, reparse_count, timestamp = batch.agg(
                F.count("*"),
                F.count("reason"),
                F.count_if(F.isnull("reason") & F.isnotnull("payload")),
                times.stamp(F.max("batch_time")),
            ).first()
            # Replays are idempotent: a batch keeps its original timestamp, so its file is reused.
            stem = f"{topic}_{timestamp}_{runs.get_query_id(batch)[:8]}-{batch_id}"
            if reparse_count:
                _write_all_fields(
                    batch.filter(F.isnull("reason")), schema.names, folder, stem
                )
            elif message_count > rejected_count:
                write_snapshot(
                    _select_accepted(batch).select(*schema.names), folder, stem
                )
            if rejected_count:
                runs.add_once(quarantine, _select_rejected(batch, topic), batch_id)
        if not counts_folder.exists(f"{batch_id}-{message_count}"):
            counts_folder.create(f"{batch_id}-{message_count}", "")
        log.info(
            "Batch %d of %s: %d messages, %d rejected",
            batch_id,
            topic,
            message_count,
            rejected_count,
        )
        totals.accepted += message_count - rejected_count
        totals.rejected += rejected_count

    needs_reparse = _may_have_undeclared_keys(schema.names) & (
        topic in DYNAMIC_SCHEMA_TOPICS
    )
    decoded = _decode_and_prune_payloads(messages, schema, needs_reparse).withColumn(
        "batch_time", F.current_timestamp()
    )
    run.execute(decoded.writeStream.foreachBatch(write_batch))
    return totals


def count_consumed_messages(spark: SparkSession, run: StreamRun) -> int:
    """Count the messages consumed by ``land_messages`` across all runs sharing a checkpoint."""
    return sum(
        int(name.partition("-")[2])
        for name, _ in _get_batch_counts_folder(spark, run).entries("*[0-9]")
    )


def land_gps_bounded(messages: DataFrame, lake: Lake, run: StreamRun) -> Landed:
    """Land GPS messages in a scheduled run: by default 30 seconds, with a 10-second trigger."""
    duration_s = SHORT_RUN_DURATION_S if run.duration_s is None else run.duration_s
    bounded_run = replace(
        run, duration_s=duration_s, interval_s=run.interval_s or SHORT_RUN_INTERVAL_S
    )
    return land_messages(messages, "gps", lake, bounded_run)


def status_messages_table(spark: SparkSession, path: str) -> Table:
    schema_ddl = (
        f"message_id long, publish_time timestamp, {schemas.STATUS_EVENT.toDDL()}"
    )
    return Table(spark, path, schema=schema_ddl)


def ingest_status_once(
    messages: DataFrame, target: Table, quarantine: Table, run: StreamRun
) -> None:
    """Store or quarantine each status message exactly once, however late it is redelivered.

    There is no watermark, so the state store retains the ID of every message seen.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            message_count, rejected_count = batch.agg(
                F.count("*"), F.count("reason")
            ).first()
            if message_count > rejected_count:
                runs.add_once(target, _select_accepted(batch), batch_id)
            if rejected_count:
                runs.add_once(quarantine, _select_rejected(batch, "status"), batch_id)

    deliveries = thin_copies(_decode_and_prune_payloads(messages, schemas.STATUS_EVENT))
    run.execute(
        deliveries.dropDuplicates(["message_id"]).writeStream.foreachBatch(write_batch)
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected deliveries, each with its rejection reason and raw payload."""
    return Table(spark, path, schema=QUARANTINE_SCHEMA)


def quarantine_messages(
    topics: Mapping[str, DataFrame], quarantine: Table, run: StreamRun
) -> None:
    """Quarantine the rejected messages of several topics, without landing the accepted ones."""
    rejected = union_by_name(
        _select_rejected(decode_messages(messages, schemas.DATASETS[topic]), topic)
        for topic, messages in topics.items()
    )
    runs.append_stream(rejected, quarantine, run)


def read_quarantine(quarantine: Table) -> DataFrame:
    """Return one row per rejected message, with its delivery count in ``deliveries``."""
    df = quarantine.read()
    return df.groupBy(*df.columns).agg(F.count("*").alias("deliveries"))


def _get_batch_counts_folder(spark: SparkSession, run: StreamRun) -> Folder:
    """Return the folder of empty per-batch marker files, named by batch ID and message count."""
    return Folder(spark, f"{run.checkpoint}/tally")


def _decode_and_prune_payloads(
    messages: DataFrame, schema: StructType, keep_payload: Column | bool = False
) -> DataFrame:
    """Decode messages, keeping the payload only if rejected or where ``keep_payload`` is true."""
    payload = F.when(F.col("reason").isNotNull() | keep_payload, F.col("payload"))
    return decode_messages(messages, schema).withColumn("payload", payload)


def _may_have_undeclared_keys(declared_names: list[str]) -> Column:
    declared_pattern = "|".join(map(re.escape, declared_names))
    return (
        F.col("payload").cast("string").rlike(rf'[{{,]\s*+"(?!(?:{declared_pattern})")')
    )


def _write_all_fields(
    accepted: DataFrame, declared_names: list[str], folder: str, stem: str
) -> None:
    """Write a snapshot with a column per key, reparsing only messages that kept their payload."""
    fields = raw_json_fields(F.col("payload").cast("string")).alias("fields")
    with cached(
        accepted.filter(F.isnotnull("payload")).select(*declared_names, fields)
    ) as reparsed:
        extra_names = sorted(
            collect_field_names(reparsed, "fields").difference(declared_names)
        )
        combined = union_by_name(
            [reparsed, accepted.filter(F.isnull("payload")).select(*declared_names)]
        )
        flattened = combined.select(
            *declared_names,
            *(F.try_element_at("fields", F.lit(key)) for key in extra_names),
        )
        write_snapshot(
            flattened.toDF(*deduplicate_column_names(declared_names + extra_names)),
            folder,
            stem,
            declared_names + extra_names,
        )


def _select_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).drop("payload", "reason")


def _select_rejected(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), "message_id", "publish_time", "reason", "payload"
    )
