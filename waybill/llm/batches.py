"""Helpers for running vectorized functions over text in size-limited Arrow batches."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_of(name: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, as intermediate arrays are tens of times the text size."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "2m")


def with_batch_columns(
    df: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[..., Sequence],
    *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``batch_fn`` to each batch of ``inputs``.

    ``batch_fn`` returns one array per output column. Each task has its own copy, which may keep
    state across batches.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def process_batch(*batch: pa.Array) -> pa.Array:
        values = zip(batch_fn(*batch), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(v, f.type) for v, f in values], fields=fields
        )

    output_names = {name.lower() for name in schema.names}
    replaced_cols = [df[name] for name in df.columns if name.lower() in output_names]
    # The generator acts as an optimizer barrier, so downstream filters do not re-evaluate the UDF.
    return df.select("*", F.inline(F.array(process_batch(*inputs)))).drop(
        *replaced_cols
    )
