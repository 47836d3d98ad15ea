"""Vectorized NumPy processing for large numbers of small groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a pandas DataFrame sorted by non-null keys."""
    is_start = np.zeros(len(pdf), dtype=bool)
    is_start[:1] = True
    for key in keys:
        values = pdf[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func(pdf, group_starts)`` to batches that each contain many complete, sorted groups.

    ``applyInPandas`` makes one Python call per group, and that overhead dominates for groups of a
    few dozen rows. The caller must choose non-null keys whose groups are bounded in size.
    """

    def process_groups(chunks: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(chunks, ignore_index=True)
        return func(pdf, group_starts(pdf, keys))

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered = []
        for batch in batches:
            # Buffer the last group, since it may continue in the next batch.
            last_start = group_starts(batch, keys)[-1]
            if last_start > 0:
                yield process_groups([*buffered, batch.iloc[:last_start]])
                buffered = []
            buffered.append(batch.iloc[last_start:])
        if buffered:
            yield process_groups(buffered)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(process_partition, schema)
    )
