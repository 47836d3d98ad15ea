"""As-of join implemented as an equi-join on short time blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.rows import with_exchange_reuse, union_by_name
from waybill.operators.skew import lookup_join
from waybill.operators.timelines import BLOCK, time_block


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    block_s: int = 900,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    ``right`` must have at most one row per key and second. Its rows become validity intervals
    within short time blocks, so the left rows are shuffled once, by key and block, and each is
    compared with at most ``block_s`` intervals. Unmatched rows get nulls.
    """
    value_columns = [name for name in right.columns if name != key]
    match_struct = F.struct(
        right_time, *(name for name in value_columns if name != right_time)
    )
    valid_from = F.col("_match")[right_time]

    def to_block(time_column: str) -> Column:
        return time_block(F.unix_seconds(time_column), block_s)

    keyed = right.select(
        key, to_block(right_time).alias(BLOCK), match_struct.alias("_match")
    )
    changes = with_exchange_reuse(keyed.dropna())
    left_blocks = left.select(
        key, to_block(left_time).alias(BLOCK), F.lit(True).alias("_asked")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        union_by_name([changes, left_blocks.distinct()])
        .groupBy(key, BLOCK)
        .agg(F.max("_match").alias("_match"), F.bool_or("_asked").alias("_asked"))
        .withColumn("_match", F.max("_match").over(preceding_window))
        .filter(F.col("_asked") & F.col("_match").isNotNull())
        .drop("_asked")
    )
    block_window = Window.partitionBy(key, BLOCK).orderBy(valid_from)
    intervals = (
        union_by_name([changes, forward_filled])
        .withColumn("_until", F.lead(valid_from).over(block_window))
        .withColumnRenamed(key, "_key")
    )
    timestamp = F.col(left_time)
    valid_until = F.col("_until")
    join_conditions = [
        F.col(key) == F.col("_key"),
        to_block(left_time) == F.col(BLOCK),
        timestamp >= valid_from,
        valid_until.isNull() | (timestamp < valid_until),
    ]
    right_columns = (F.col("_match")[name].alias(name) for name in value_columns)
    return lookup_join(left, intervals, join_conditions, "left").select(
        *left.columns, *right_columns
    )
