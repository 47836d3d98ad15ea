"""Streaming curation of status and GPS messages.

Duplicates are dropped no matter how late they arrive, so these streams keep one small key per
stored row in their state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.skew import SALT, thin_copies
from waybill.session import cached, task_count
from waybill.sinks.curated import CuratedFolder
from waybill.sinks.tables import Table
from waybill.streaming import events
from waybill.streaming.runs import StreamRun, add_once, append_stream


def curate_status(
    messages: DataFrame, orders: CuratedFolder, target: Table, run: StreamRun
) -> None:
    """Append distinct clean events that match a curated order. Orders are read once at startup."""
    clean_events = thin_copies(
        events.parse_status_events(messages).select(*schemas.STATUS_EVENT.names)
    )
    # Partition and sort the order IDs once, so each micro-batch shuffles only its own events.
    order_ids = orders.read().select("order_id").repartition("order_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            add_once(target, with_listed_order(batch, order_ids), batch_id)

    with cached(order_ids.sortWithinPartitions("order_id")) as order_ids:
        run.execute(clean_events.dropDuplicates().writeStream.foreachBatch(write_batch))


def with_listed_order(batch: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Filter a batch of distinct events to those matching ``order_ids``. Scans the batch twice.

    Only distinct salted keys are joined to the orders, which avoids skew from a hot order even
    when the stream runs without adaptive query execution.
    """
    salt = F.pmod(F.xxhash64(*batch.columns), 4 * task_count(batch.sparkSession))
    salted_events = batch.withColumn(SALT, salt)
    salted_keys = salted_events.select("order_id", SALT).distinct()
    matched_keys = salted_keys.join(order_ids, "order_id", "left_semi")
    return salted_events.join(matched_keys, salted_keys.columns, "left_semi").drop(SALT)


def pings_table(spark: SparkSession, path: str) -> Table:
    """Return the pings table, partitioned by ``timely`` to separate late or clock-skewed pings."""
    return Table(spark, path, partition_by=["timely"])


def curate_pings(messages: DataFrame, target: Table, run: StreamRun) -> None:
    """Append valid GPS messages, deduplicated by message ID, with a ``timely`` flag."""
    pings = thin_copies(events.pings(messages)).dropDuplicates(["message_id"])
    append_stream(
        pings.withColumn("timely", events.is_timely("event_time")), target, run
    )
