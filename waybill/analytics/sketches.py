"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.numbers import total
from waybill.operators.totals import with_subtotals
from waybill.plans.cleaning import usable_pings

# 2**15 registers: at most 32 KB per day, with a standard error of 0.6%.
SKETCH_BITS = 15
SPEED_PERCENTILES = (50, 90, 99)
# The relative rank error of a reported speed is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def build_daily_courier_sketches(raw_pings: DataFrame) -> DataFrame:
    """Return each day's usable ping count and a HyperLogLog sketch of its courier IDs."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("courier_id"), SKETCH_BITS)
    return (
        usable_pings(raw_pings)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count("*").alias("pings"), sketch.alias("sketch"))
    )


def active_couriers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into ping totals and courier estimates per day, per week and overall."""
    return with_subtotals(
        daily_sketches.withColumn("week", F.trunc("day", "week")),
        {"day": ["day"], "week": ["week"]},
        total("pings").alias("pings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("couriers"),
    ).select(
        "grain", F.coalesce("day", "week").alias("period_start"), "pings", "couriers"
    )


def estimate_speed_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate speed percentiles over plausible steps, by hour of day."""
    quantiles = [percent / 100 for percent in SPEED_PERCENTILES]
    speeds = F.percentile_approx(
        F.col("step_m") / F.col("step_s"), quantiles, QUANTILE_ACCURACY
    )
    speed_by_percentile = F.map_from_arrays(F.lit(list(SPEED_PERCENTILES)), "speeds")
    return (
        steps.filter("plausible")
        .groupBy(F.hour("event_time").alias("hour_of_day"))
        .agg(F.count("*").alias("fixes"), speeds.alias("speeds"))
        .select(
            "hour_of_day",
            "fixes",
            F.explode(speed_by_percentile).alias("pct", "speed_mps"),
        )
        .select("hour_of_day", "pct", "fixes", "speed_mps")
    )


def find_heavy_hitters(raw_pings: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return exact counts for couriers that send more than ``1 / inverse_support`` of all pings.

    A frequent-items sketch identifies candidates and a second pass counts only those, so neither
    pass stores or shuffles a counter for every courier.
    """
    courier_ids = raw_pings.select("courier_id").dropna()
    # The sketch holds at most 2 * inverse_support IDs, which bounds the broadcast size.
    frequent_items = courier_ids.freqItems(
        ["courier_id"], support=1 / (2 * inverse_support)
    )
    candidates = frequent_items.select(
        F.explode("courier_id_freqItems").alias("courier_id")
    )
    return (
        courier_ids.join(F.broadcast(candidates), "courier_id", "left_semi")
        .groupBy("courier_id")
        .agg(F.count("*").alias("pings"))
        .filter(
            F.col("pings") * inverse_support > courier_ids.agg(F.count("*")).scalar()
        )
    )
