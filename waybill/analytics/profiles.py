"""Column profiling for validating data shared with downstream teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from waybill.functions.numbers import total
from waybill.operators.rows import column_named, create_small_table, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, missing, distinct and top-value counts per column, even for an empty table.

    Nulls and empty strings count as missing. Equality follows the column type, so 0 equals -0.
    """
    string_columns = [
        (
            column_named(f.name) + 0.0
            if f.dataType == DoubleType()
            else column_named(f.name)
        ).cast("string")
        for f in df.schema
    ]
    unpivoted = df.select(
        F.posexplode(F.array(*string_columns)).alias("position", "value")
    )
    positions = create_small_table(
        df.sparkSession, zip(range(len(string_columns))), "position int"
    )
    count = F.col("count")
    is_missing = F.coalesce("value", F.lit("")) == ""
    return (
        union_by_name([unpivoted.groupBy("position", "value").count(), positions])
        .groupBy(
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            (F.col("position") + 1).alias("column_no"),
        )
        .agg(
            total(count).alias("row_count"),
            total(F.when(is_missing, count)).alias("missing"),
            F.count_if(~is_missing).alias("distinct_values"),
            F.max(F.when(is_missing, 0).otherwise(count)).alias("top_count"),
        )
    )
