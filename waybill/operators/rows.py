"""Helpers for selecting, ranking, unioning and sorting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from source data."""
    return F.col("`" + name.replace("`", "``") + "`")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark limits each key to ``n`` rows before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form their own group."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once and place its column last.

    The optimizer inlines an expression into every filter that references its column. Wrapping
    expensive expressions in a single-row generator acts as an optimization barrier.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    exploded_df = rows.withColumn("_computed", F.explode(F.array(computed))).drop(
        *columns
    )
    return exploded_df.select("*", "_computed.*").drop("_computed")


def with_exchange_reuse(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier so that all downstream branches reuse the upstream shuffles.

    Spark reuses an exchange only if the subplans are identical, so this blocks per-branch
    predicate pushdown and column pruning.
    """
    return with_columns_evaluated_once(
        rows, **{name: column_named(name) for name in rows.columns}
    )


def select_existing_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that are missing."""
    return rows.select(*(name for name in names if name in rows.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with the name of each source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sort_balanced(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Sort globally with nulls first, allowing a hot key to span multiple partitions.

    Set ``tasks`` if the data expands after the sort, since Spark cannot size partitions for that.
    """
    salted_df = rows.withColumn("_tie", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([tasks] if tasks else []), *keys, "_tie"
    )
    return partitioned_df.sortWithinPartitions(*keys).drop("_tie")


def create_small_table(
    spark: SparkSession, values: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame, such as a file listing or run report, with exact size stats."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
