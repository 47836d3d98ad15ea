"""Aggregations with subtotals and a grand total."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.rows import union_by_name


def with_subtotals(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at each named grain and add a grand total with the grain ``total``.

    The ``grain`` column distinguishes subtotals from groups with a null key. Unlike ``cube``
    and ``rollup``, this returns a grand total even for empty input.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(2**bit for bit, key in enumerate(reversed(keys)) if key not in grain)

    labels = (
        F.when(F.grouping_id() == grouping_id(grain), name)
        for name, grain in grains.items()
    )
    subtotals_df = rows.groupingSets(list(grains.values()), *keys).agg(
        F.coalesce(*labels).alias("grain"), *measures
    )
    grand_total_df = rows.agg(*measures)
    report_df = union_by_name(
        [subtotals_df, grand_total_df.withColumn("grain", F.lit("total"))]
    )
    return report_df.select("grain", *keys, *grand_total_df.columns)
