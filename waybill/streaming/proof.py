"""Proof of delivery: join delivery events to the courier's GPS pings from around the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.rows import union_by_name
from waybill.sinks.tables import Table
from waybill.streaming import events
from waybill.streaming.runs import StreamRun, append_stream

PROOF_TOLERANCE_S = 120
TIME_BUCKET_S = 900


def collect_delivery_proof(
    status_topic: DataFrame,
    gps_topic: DataFrame,
    target: Table,
    run: StreamRun,
    num_salts: int = 4,
) -> None:
    """Append each timely delivery event, plus one row per matching ping.

    An outer join would not emit an unmatched delivery until the watermark passes it, which takes
    hours and never happens if the topics go idle. Instead, each delivery is written immediately
    and pings are appended as they match. ``read_delivery_proof`` filters out the placeholder row
    once a delivery has a match.

    To reduce skew, pings for each courier and time bucket are salted across ``num_salts`` tasks,
    and the much smaller delivery side is replicated to each. ``num_salts`` must not change for
    the lifetime of a checkpoint.
    """
    delivered_events = events.parse_status_events(status_topic).filter(
        F.col("status") == "delivered"
    )
    deliveries = events.deduplicate_timely_messages(delivered_events, "ts", run).select(
        F.col("message_id").alias("status_message_id"), "order_id", "courier_id", "ts"
    )
    delivered_s = F.unix_seconds("ts")
    time_buckets = F.sequence(
        F.floor((delivered_s - PROOF_TOLERANCE_S) / TIME_BUCKET_S),
        F.floor((delivered_s + PROOF_TOLERANCE_S) / TIME_BUCKET_S),
    )
    salted_deliveries = deliveries.withColumn(
        "slot", F.explode(time_buckets)
    ).withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    pings = events.deduplicate_timely_messages(
        events.pings(gps_topic), "event_time", run
    ).select(
        F.col("courier_id").alias("sender"),
        F.floor(F.unix_seconds("event_time") / TIME_BUCKET_S).alias("ping_slot"),
        F.pmod(F.hash("message_id"), num_salts).alias("ping_salt"),
        F.col("message_id").alias("gps_message_id"),
        "event_time",
        "lat",
        "lon",
    )
    tolerance = F.expr(f"INTERVAL {PROOF_TOLERANCE_S} SECONDS")
    join_conditions = [
        F.col("courier_id") == F.col("sender"),
        F.col("slot") == F.col("ping_slot"),
        F.col("salt") == F.col("ping_salt"),
        F.col("event_time").between(F.col("ts") - tolerance, F.col("ts") + tolerance),
    ]
    matched = salted_deliveries.join(pings, join_conditions).select(
        *deliveries.columns, "gps_message_id", "event_time", "lat", "lon"
    )
    append_stream(union_by_name([matched, deliveries]), target, run)


def read_delivery_proof(table: Table) -> DataFrame:
    """Return one row per delivery and matching ping, or one row with nulls if none matches yet."""
    df = table.read()
    matched = df.filter(F.col("gps_message_id").isNotNull())
    matched_ids = matched.select("status_message_id").distinct()
    unmatched = df.filter(F.col("gps_message_id").isNull()).join(
        matched_ids, matched_ids.columns, "anti"
    )
    return matched.unionByName(unmatched)
