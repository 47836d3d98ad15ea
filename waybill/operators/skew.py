"""Data skew mitigation: distribute hot keys across multiple tasks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.rows import with_exchange_reuse, union_by_name
from waybill.session import task_count

SALT = "_salt"

# Caps the size of the broadcast hot key list. Any other key has under 1/10,000 of the rows and
# gets a single salt.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that lets AQE split the skewed partitions of ``rows``.

    Skew join optimization requires both sides to come directly from a shuffle, which is not the
    case for a lookup just aggregated by the join key. Hiding that partitioning from the optimizer
    costs one small shuffle.
    """
    return rows.join(with_exchange_reuse(lookup), on, how)


def thin_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, ahead of a global deduplication.

    Unlike in batch mode, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so every copy of a heavily duplicated row would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


class SaltPlan:
    """Per-key salt counts, sized for about ``rows_per_salt`` rows per salt.

    Each input row counts as ``weight`` rows.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_salt: int, weight: Column | int = 1
    ):
        max_salts = 4 * task_count(rows.sparkSession)
        num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts))
        self._key = key
        self._count = F.coalesce("_salts", F.lit(1))
        self._hot_keys = (
            rows.groupBy(F.col(key).alias("_hot_key"))
            .agg(F.sum(F.lit(weight)).alias("count"))
            .filter(F.col("count") > rows_per_salt)
            .orderBy(F.desc("count"), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .select("_hot_key", num_salts.alias("_salts"))
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        # The partition ID spreads identical rows and, unlike a random value, is stable on retry.
        row_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
        return self._with_salt(rows, F.pmod(row_hash, self._count))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_salt(rows, F.explode(F.sequence(F.lit(0), self._count - 1)))

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Perform an inner or left join, salting the left side and replicating the right."""
        if how not in ("inner", "left"):
            raise ValueError(f"A salted join is inner or left, not {how}")
        # Force a sort-merge join: a broadcast join would preserve any skew in the input partitions.
        replicated_df = self.copy(right).hint("merge")
        return self.deal(left).join(replicated_df, [self._key, SALT], how).drop(SALT)

    def bundle(self, rows: DataFrame, size: int) -> DataFrame:
        """Collect each key's rows into arrays of at most ``size``, each with a ``bundle_id``."""
        value_cols = rows.drop(self._key).columns
        row_index = (
            F.row_number().over(
                Window.partitionBy(self._key, SALT).orderBy(*value_cols)
            )
            - 1
        )
        return (
            self.deal(rows)
            .withColumn("_bundle_no", F.floor(row_index / size))
            .groupBy(self._key, SALT, "_bundle_no")
            .agg(F.collect_list(F.struct(*value_cols)).alias("bundle"))
            .select(self._key, F.hash(SALT, "_bundle_no").alias("bundle_id"), "bundle")
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        is_hot_key = F.col(self._key).eqNullSafe(F.col("_hot_key"))
        joined_df = rows.join(F.broadcast(self._hot_keys), is_hot_key, "left")
        return joined_df.select(*rows.columns, salt.alias(SALT))


def count_rows_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per key, with one count column for each named DataFrame."""
    keys_df = union_by_name(
        df.select(key, F.lit(True).alias(name)) for name, df in dfs.items()
    )
    return keys_df.groupBy(key).agg(*(F.count(name).alias(name) for name in dfs))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str, rows_per_salt: int
) -> DataFrame:
    """Perform an inner or left many-to-many join, salting the hot keys of ``left``.

    AQE splits partitions by input size, so it misses keys whose skew only appears in the join
    output.
    """
    return SaltPlan(left, key, rows_per_salt).join(left, right, how)
