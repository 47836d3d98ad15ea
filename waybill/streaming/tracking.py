"""Track each order's location using its courier's pings between pickup and close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.rows import union_by_name
from waybill.operators.skew import lookup_join, thin_copies
from waybill.operators.timelines import BLOCK, time_block, with_running
from waybill.schemas import CLOSING_STATUSES
from waybill.session import cached, materialize, materialize_with_metrics
from waybill.sinks.tables import Table
from waybill.streaming import events, runs
from waybill.streaming.runs import StreamRun

_TRIP_COLUMNS = ["order_id", "courier_id", "picked_up_at", "closed_at"]
_TRACKING_SCHEMA = (
    "order_id long, courier_id string, picked_up_at timestamp, closed_at timestamp, pings long, "
    "latest struct<event_time: timestamp, message_id: long, lat: double, lon: double>"
)
_MAX_TIMESTAMP_S = 2**40
_TIME_BUCKET_S = 3600


class OrderTracking:
    """Maintain the ``orders`` table and the ``events`` and ``pings`` history used to recompute it.

    A late status message can change an order's courier or time range, regardless of the lag
    between the two topics. Orders with a status event in the batch are therefore recomputed from
    the stored pings since pickup. Other orders are updated incrementally with the batch's pings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.orders = Table(
            spark, f"{path}/orders", keys=["order_id"], schema=_TRACKING_SCHEMA
        )
        self.events = Table(spark, f"{path}/events")
        self.pings = Table(spark, f"{path}/pings")

    def follow(
        self, status_topic: DataFrame, gps_topic: DataFrame, run: StreamRun
    ) -> None:
        """Consume both topics. The deduplication state holds ping IDs from the last few hours."""
        status_events = (
            events.parse_status_events(status_topic)
            .filter(events.is_timely("ts") & F.col("order_id").isNotNull())
            .filter(F.col("status").isin("picked_up", *CLOSING_STATUSES))
            .select("order_id", "courier_id", "status", "ts")
        )
        pings = events.deduplicate_timely_messages(
            events.pings(gps_topic), "event_time", run
        ).select(
            "courier_id",
            F.unix_seconds("event_time").alias("second"),
            F.struct("event_time", "message_id", "lat", "lon").alias("ping"),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                new_pings = batch.filter("ping IS NOT NULL").select(*pings.columns)
                new_events = batch.filter("ping IS NULL").select(*status_events.columns)
                runs.add_once(self.pings, new_pings, batch_id)
                runs.add_once(self.events, new_events, batch_id)
                if not runs.is_batch_committed(self.orders, batch, batch_id):
                    order_ids = new_events.select("order_id").distinct()
                    updates = union_by_name(
                        [
                            self._recounted(order_ids),
                            self._extended(order_ids, new_pings),
                        ]
                    )
                    self.orders.add(
                        updates, **runs.build_commit_metadata(batch, batch_id)
                    )

        run.execute(
            union_by_name([thin_copies(status_events), pings]).writeStream.foreachBatch(
                process_batch
            )
        )

    def read(self) -> DataFrame:
        return (
            self.orders.read()
            .select(*_TRIP_COLUMNS, "pings", "latest.*")
            .drop("message_id")
        )

    def _recounted(self, order_ids: DataFrame) -> DataFrame:
        status_events = lookup_join(self.events.read(), order_ids, "order_id")
        is_pickup = F.col("status") == "picked_up"
        first_pickup = F.min(F.struct("ts", F.isnull("courier_id"), "courier_id"))
        pickups = (
            status_events.filter(is_pickup)
            .groupBy("order_id")
            .agg(
                first_pickup["courier_id"].alias("courier_id"),
                first_pickup["ts"].alias("picked_up_at"),
            )
        )
        closing_ts = F.when(
            ~is_pickup & (F.col("ts") >= F.col("picked_up_at")), F.col("ts")
        )
        trips, min_pickup_s = materialize_with_metrics(
            lookup_join(status_events.drop("courier_id"), pickups, "order_id")
            .groupBy(*pickups.columns)
            .agg(F.min(closing_ts).alias("closed_at")),
            F.min(F.unix_seconds("picked_up_at")),
        )
        return _add_ping_stats(
            trips, self.pings.read().filter(F.col("second") >= F.lit(min_pickup_s))
        )

    def _extended(self, recomputed_ids: DataFrame, new_pings: DataFrame) -> DataFrame:
        min_ping_s = F.lit(new_pings.agg(F.min("second")).first()[0])
        may_overlap = (
            F.coalesce(F.unix_seconds("closed_at"), F.lit(_MAX_TIMESTAMP_S))
            >= min_ping_s
        )
        remaining_orders = self.orders.read().join(
            recomputed_ids, "order_id", "left_anti"
        )
        candidates = materialize(remaining_orders.filter(may_overlap))
        deltas = _add_ping_stats(candidates.select(*_TRIP_COLUMNS), new_pings).filter(
            "pings > 0"
        )
        return (
            union_by_name([candidates.join(deltas, "order_id", "left_semi"), deltas])
            .groupBy(*_TRIP_COLUMNS)
            .agg(F.sum("pings").alias("pings"), F.max("latest").alias("latest"))
        )


def _add_ping_stats(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Add each trip's ping count (``pings``) and latest ping (``latest``).

    Both come from running aggregates taken just before pickup and at close. This avoids join
    fan-out when a courier's trips overlap or an order is never closed.
    """
    closed_s = F.coalesce(F.unix_seconds("closed_at"), F.lit(_MAX_TIMESTAMP_S))
    bounds = F.array(F.unix_seconds("picked_up_at") - 1, closed_s)
    boundary_rows = trips.withColumn("second", F.explode(bounds))
    timeline = union_by_name([pings, boundary_rows]).withColumn(
        BLOCK, time_block(F.col("second"), _TIME_BUCKET_S)
    )
    running_totals = with_running(
        timeline,
        ["courier_id"],
        ["second", "order_id"],
        sums={"so_far": F.isnull("order_id").cast("int")},
        maxima={"latest": F.col("ping")},
    )
    ping_count = F.max("so_far") - F.min("so_far")
    return (
        running_totals.dropna(subset="order_id")
        .groupBy(*_TRIP_COLUMNS)
        .agg(
            ping_count.alias("pings"),
            F.when(ping_count > 0, F.max("latest")).alias("latest"),
        )
    )
