"""Per-key streaming state and timers, with memory use independent of the number of keys."""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

StateUpdateFunc = Callable[
    [tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]


def apply_stateful_update(
    groups: GroupedData,
    update_func: StateUpdateFunc,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Apply ``update_func`` to each key's new rows and event-time timeouts, returning its output.

    A Python worker flushes state only with a full batch of output rows, so it would buffer the
    state of every key that emits nothing. Each such key therefore emits a placeholder row, which
    is filtered out afterwards.
    """
    schema = StructType.fromDDL(output_schema).add("_is_change", "boolean")
    zeros = {
        field.name: pa.array([0]).cast(field.type) for field in to_arrow_schema(schema)
    }
    placeholder = pa.table(zeros).to_pandas()

    def update_with_placeholder(*args) -> Iterator[pd.DataFrame]:
        is_empty = True
        for changes in filter(len, update_func(*args)):
            is_empty = False
            yield changes.assign(_is_change=True)
        if is_empty:
            yield placeholder

    timeout = GroupStateTimeout.EventTimeTimeout
    output = groups.applyInPandasWithState(
        update_with_placeholder, schema, state_schema, "update", timeout
    )
    return output.where("_is_change").drop("_is_change")
