"""Helpers for running SQL definitions and comparing tables regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from waybill.definitions import sql_definition


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, comparing floats within a small tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(left, right, rtol=1e-11, atol=1e-9, equal_nan=True)
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal & pc.equal(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort by all columns, non-float columns first."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql_definition(
    df: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql_definition(name), data_dir))


def run_sql_definition(name: str, data_dir: str | Path) -> list[Row]:
    return [Row(**row) for row in run_sql(sql_definition(name), data_dir).to_pylist()]


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
