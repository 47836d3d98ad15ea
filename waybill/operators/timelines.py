"""Skew-resistant window operations over the history of each key.

A plain window sends all rows of a key to one task. These operators split each history into
blocks, compute within each block, and exchange only a row or two per block across boundaries.
The block ID is kept in the ``BLOCK`` column, so consecutive operators share one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import materialize

BLOCK = "_block"
BLOCK_S = 86_400


def time_block(seconds: Column, block_s: int = BLOCK_S) -> Column:
    return F.floor(seconds / block_s)


def with_overlapping_blocks(
    rows: DataFrame, seconds: Column, overlap_s: int
) -> DataFrame:
    """Assign time blocks, replicating the last ``overlap_s`` seconds of each into the next."""
    if not 0 <= overlap_s <= BLOCK_S:
        raise ValueError(f"The overlap must be between 0 and {BLOCK_S} seconds")
    block = time_block(seconds)
    end_block = time_block(seconds + overlap_s)
    blocks = F.when(block == end_block, F.array(block)).otherwise(
        F.array(block, end_block)
    )
    return rows.withColumn(BLOCK, F.explode(blocks))


def with_balanced_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Assign similarly sized blocks by range partitioning, for data with unbounded daily volume."""
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        BLOCK, F.spark_partition_id()
    )
    # Range bounds are resampled on each evaluation, and all consumers must see the same bounds.
    return materialize(partitioned_df)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    seconds: Column,
    columns: Sequence[str],
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, of any age."""
    values = F.struct(*columns)
    order = ["_seconds", *ties]
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    lagged_df = rows.withColumns(
        {"_seconds": seconds, BLOCK: time_block(seconds)}
    ).withColumns(
        {
            "previous": F.lag(values).over(block_window),
            "_is_last": F.lead("_seconds").over(block_window).isNull(),
        }
    )
    is_first = F.col("previous").isNull()
    block_starts_df = (
        lagged_df.filter(is_first | F.col("_is_last"))
        .withColumn(
            "_across", F.lag(values).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(is_first)
        .withColumn("previous", F.col("_across"))
        .drop("_across")
    )
    return (
        lagged_df.filter(~is_first)
        .unionByName(block_starts_df)
        .drop("_seconds", "_is_last")
    )


def with_recent_previous(
    rows: DataFrame,
    keys: Sequence[str],
    seconds: Column,
    columns: Sequence[str],
    lookback_s: int,
) -> DataFrame:
    """Like ``with_previous`` in a single shuffle, but null if the gap exceeds ``lookback_s``."""
    current_s = F.col("_seconds")
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(current_s)
    is_recent = current_s - F.lag(current_s).over(block_window) <= lookback_s
    previous = F.struct(
        *(F.lag(name).over(block_window).alias(name) for name in columns)
    )
    return (
        with_overlapping_blocks(
            rows.withColumn("_seconds", seconds), current_s, lookback_s
        )
        .withColumn("previous", F.when(is_recent, previous))
        .filter(F.col(BLOCK) == time_block(current_s))
        .drop("_seconds")
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima_ahead: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key running sums and maxima over preceding rows, and minima over following rows.

    All three include the current row. Keys must be non-null, and ``BLOCK`` must be
    non-decreasing when sorted by ``order``.
    """

    def null_safe_add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    block_aggs = []
    carry_exprs = []
    local_exprs = {}
    combined_exprs = {}
    for columns, agg_fn, combine_fn, direction in (
        (sums, F.sum, null_safe_add, F.asc),
        (maxima, F.max, F.greatest, F.asc),
        (minima_ahead, F.min, F.least, F.desc),
    ):
        key_window = Window.partitionBy(*keys).orderBy(direction(BLOCK))
        carry_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        block_window = Window.partitionBy(*keys, BLOCK).orderBy(*map(direction, order))
        for name, value in (columns or {}).items():
            block_aggs.append(agg_fn(value).alias(name))
            carry_exprs.append(agg_fn(name).over(carry_window).alias(name))
            local_exprs[name] = agg_fn(value).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            combined_exprs[name] = combine_fn(F.col(name), F.col("_carried")[name])

    carry_df = (
        rows.groupBy(*keys, BLOCK)
        .agg(*block_aggs)
        .select(*keys, BLOCK, F.struct(*carry_exprs).alias("_carried"))
    )
    joined_df = rows.withColumns(local_exprs).join(carry_df, [*keys, BLOCK], "left")
    return joined_df.withColumns(combined_exprs).drop("_carried")


def merge_adjacent_periods(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's contiguous periods, where one starts exactly when the previous one ends.

    Requires ``started_at``, a distinct ``ended_at`` and a ``BLOCK`` derived from the end time.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("ended_at")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    previous_end = F.lag("ended_at").over(block_window)

    def merge_within_blocks(periods_df: DataFrame) -> DataFrame:
        group_start = F.when(
            ~previous_end.eqNullSafe(F.col("started_at")), F.col("started_at")
        )
        return (
            periods_df.withColumn("started_at", group_start)
            .withColumn("started_at", F.max("started_at").over(running_window))
            .groupBy(*keys, BLOCK, "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(F.sum(name).alias(name) for name in sums),
                *(F.max(name).alias(name) for name in maxima),
            )
        )

    # Only a block's first and last merged periods can cross a boundary. Assign them to a shared
    # null block so that the second pass can merge them.
    is_interior = (
        previous_end.isNotNull() & F.lead("ended_at").over(block_window).isNotNull()
    )
    partial_df = merge_within_blocks(rows).withColumn(
        BLOCK, F.when(is_interior, F.col(BLOCK))
    )
    return merge_within_blocks(partial_df).drop(BLOCK)
