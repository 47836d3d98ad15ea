"""Fleet-wide analytics: ping heatmaps, courier encounters and order handoff groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.tracks import plausible_or_zero
from waybill.functions.geo import cell_index
from waybill.operators.graphs import connected_components, with_component_size
from waybill.operators.proximity import SearchBounds, proximity_join
from waybill.operators.skew import lookup_join

HEATMAP_CELLS_PER_DEGREE = 100
# Every fix is a probe. Boxes of twice the search range cut replication from 16 copies to five.
ENCOUNTER_RANGE = SearchBounds(radius_m=50, after_s=60, box_scale=2)


def build_ping_heatmap(steps: DataFrame) -> DataFrame:
    """Aggregate fix count, distinct couriers and average speed by map cell and hour of day."""
    speed = F.try_divide(
        F.sum(plausible_or_zero("step_m")), F.sum(plausible_or_zero("step_s"))
    )
    return steps.groupBy(
        cell_index(F.col("lat"), HEATMAP_CELLS_PER_DEGREE).alias("cell_y"),
        cell_index(F.col("lon"), HEATMAP_CELLS_PER_DEGREE).alias("cell_x"),
        F.hour("event_time").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("fixes"),
        F.count_distinct("courier_id").alias("couriers"),
        speed.alias("speed_mps"),
    )


def find_courier_encounters(fixes: DataFrame) -> DataFrame:
    """Find pairs of couriers with fixes within ``ENCOUNTER_RANGE`` and count their contacts."""
    probe_courier = F.col("probe.courier_id")
    point_courier = F.col("point.courier_id")
    probe_time = F.col("probe.event_time")
    # The join only looks forward in time, so only same-second matches need deduplicating.
    is_canonical_pair = (probe_time < F.col("point.event_time")) | (
        probe_courier < point_courier
    )
    return (
        proximity_join(fixes, fixes, ENCOUNTER_RANGE)
        .filter((probe_courier != point_courier) & is_canonical_pair)
        .groupBy(
            F.least(probe_courier, point_courier).alias("courier_a"),
            F.greatest(probe_courier, point_courier).alias("courier_b"),
        )
        .agg(
            F.count("*").alias("contacts"),
            F.min(probe_time).alias("first_at"),
            F.max(probe_time).alias("last_at"),
        )
    )


def find_handoff_groups(events: DataFrame) -> DataFrame:
    """Group couriers connected by order handoffs, directly or transitively."""
    couriers = (
        events.select("order_id", F.col("courier_id").alias("target"))
        .dropna()
        .distinct()
    )
    # Linking an order's couriers to one hub yields the same components as linking every pair.
    hubs = couriers.groupBy("order_id").agg(F.min("target").alias("source"))
    edges = (
        lookup_join(couriers, hubs, "order_id").select("source", "target").distinct()
    )
    components = with_component_size(connected_components(edges))
    return components.toDF("courier_id", "group_id", "group_size")
