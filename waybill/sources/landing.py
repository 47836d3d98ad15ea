"""Readers for landing areas, where datasets arrive as timestamped CSV files."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import schemas
from waybill.files import SUCCESS_MARKER, Folder
from waybill.functions.numbers import INTEGER_PATTERN, parse_as_type, parse_real_number
from waybill.functions.times import file_time, lenient_time
from waybill.operators.ragged import deduplicate_column_names
from waybill.operators.rows import (
    column_named,
    with_exchange_reuse,
    create_small_table,
    union_by_name,
)
from waybill.sources.csv_records import describe_files, read_fields, read_header

MAX_BROADCAST_NAMES = 100_000


class Snapshot(NamedTuple):
    """A snapshot file and its 1-based sequence number in the dataset's history."""

    number: int
    file_name: str
    epoch_s: int


class Landing(ABC):
    """Base class for reading the landed files of one dataset."""

    spark: SparkSession

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one ``file_name`` row per complete file."""

    @abstractmethod
    def read(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given files (all by default), with ``file_name`` as the last column."""

    def newest(self) -> str:
        """Return the name of the file with the latest timestamp.

        Files without a timestamp sort last. Ties are broken by ascending file name.
        """
        sorted_files = self.files().orderBy(
            file_time("file_name").desc_nulls_last(), "file_name"
        )
        latest = sorted_files.first()
        if latest is None:
            raise FileNotFoundError(f"No CSV file has landed in {self}")
        return latest.file_name

    def read_newest(self) -> DataFrame:
        return self.read([self.newest()]).drop("file_name")

    def read_all(self) -> DataFrame:
        return self.read().drop("file_name")

    def snapshots(self) -> list[Snapshot]:
        """List timestamped files oldest first, keeping the smallest file name per timestamp."""
        by_time = self.files().groupBy(
            F.unix_seconds(file_time("file_name")).alias("epoch_s")
        )
        sorted_files = sorted(by_time.agg(F.min("file_name")).dropna().collect())
        return [
            Snapshot(number, name, epoch_s)
            for number, (epoch_s, name) in enumerate(sorted_files, 1)
        ]

    def read_snapshots(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read the given snapshots, tagging each row with its ``snapshot_no``."""
        snapshot_lookup = create_small_table(
            self.spark, snapshots, "snapshot_no int, file_name string"
        )
        if len(snapshots) <= MAX_BROADCAST_NAMES:
            snapshot_lookup = F.broadcast(snapshot_lookup)
        df = self.read([snapshot.file_name for snapshot in snapshots])
        return df.join(snapshot_lookup, "file_name").drop("file_name")


class LandedTable(Landing):
    """Landed files that have been loaded into one table with a ``file_name`` column."""

    def __init__(self, rows: DataFrame):
        self.spark, self._rows = rows.sparkSession, rows

    def __str__(self) -> str:
        return "the landed table"

    def files(self) -> DataFrame:
        # Stop the optimizer from removing the distinct and parsing timestamps per row, not per file.
        return with_exchange_reuse(self._rows.select("file_name").distinct())

    def read(self, file_names: Sequence[str] | None = None) -> DataFrame:
        return (
            self._rows
            if file_names is None
            else self._rows.filter(F.col("file_name").isin(*file_names))
        )


class CsvFolder(Landing):
    """A folder of ``*.csv`` files; a ``*.csv`` subfolder with a success marker counts as one file.

    Columns in ``schema`` are matched by name against each file's header, in any order. Missing
    columns and unparseable values become null. ``further`` controls whether extra columns are
    dropped, kept with inferred types, or kept under their exact names in a ``further`` map column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = StructType(),
        further: Literal["drop", "infer", "map"] = "infer",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema, self._further = schema, further

    def __str__(self) -> str:
        return self._folder.path

    def files(self) -> DataFrame:
        return create_small_table(
            self.spark, ([name] for name in self._names()), "file_name string"
        )

    def read(self, file_names: Sequence[str] | None = None) -> DataFrame:
        paths = [
            self._folder / name
            for name in (self._names() if file_names is None else file_names)
        ]
        scans = [
            self._bound(read_fields(self.spark, files, len(header), is_plain), header)
            for (header, is_plain), files in sorted(self._by_layout(paths).items())
        ]
        df = union_by_name(
            scans
            or [self._bound(create_small_table(self.spark, [], "file_path string"), [])]
        )
        columns = df.drop("file_name").columns
        if self._further == "infer":
            df = _with_inferred_types(df, columns[len(self._schema) :])
        return df.select(*map(column_named, columns), "file_name")

    def _names(self) -> list[str]:
        markers = self._folder.entries(f"*.csv/{SUCCESS_MARKER}")
        committed_folders = {marker.name.partition("/")[0] for marker in markers}
        entries = self._folder.entries("[^_.]*.csv")
        return [
            name
            for name, is_folder in entries
            if not is_folder or name in committed_folders
        ]

    def _by_layout(self, paths: list[str]) -> dict[tuple, list[str]]:
        """Group files that can be read in a single scan.

        Executors group the files by header, so the driver opens only one file per group.
        """
        file_groups = describe_files(self.spark, paths).groupBy(
            "first_line", "is_plain"
        )
        files_by_layout = defaultdict(list)
        for _, is_plain, urls in file_groups.agg(F.collect_list("file_path")).collect():
            files = list(map(unquote, urls))
            header = read_header(self.spark, files[0])
            while (
                self._further == "drop"
                and header[1:]
                and header[-1] not in self._schema.names
            ):
                header.pop()
            files_by_layout[tuple(header), is_plain] += files
        return files_by_layout

    def _bound(self, df: DataFrame, header: Sequence[str]) -> DataFrame:
        declared_columns = []
        raw_columns = list(zip(header, map(F.col, df.columns)))
        for field in self._schema:
            matches = (column for name, column in raw_columns if name == field.name)
            column = next(matches, F.lit(None).cast("string"))
            declared_columns.append(
                parse_as_type(column, field.dataType).alias(field.name)
            )

        undeclared = [
            (name, column)
            for name, column in raw_columns
            if name not in self._schema.names
        ]
        extra_columns = []
        if self._further == "infer":
            reserved_names = [*self._schema.names, "file_name"]
            names = deduplicate_column_names(
                [*reserved_names, *(name for name, _ in undeclared)]
            )[len(reserved_names) :]
            extra_columns = [
                column.alias(name) for name, (_, column) in zip(names, undeclared)
            ]
        elif self._further == "map":
            entries = chain(
                *((F.lit(name), column) for name, column in dict(undeclared).items())
            )
            extra_columns = [
                F.create_map(*entries).cast("map<string,string>").alias("further")
            ]
        return df.select(
            *declared_columns, *extra_columns, self._file_name().alias("file_name")
        )

    def _file_name(self) -> Column:
        """Return each row's source file name, or the enclosing folder name for part files."""
        depth = len([part for part in self._folder.qualified_path().split("/") if part])
        segment = F.regexp_extract("file_path", f"^(?:[^/]+/+){{{depth}}}([^/]+)", 1)
        return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _with_inferred_types(df: DataFrame, names: list[str]) -> DataFrame:
    """Cast each named string column to the first type that parses all of its values, if any."""

    def candidate_casts(column: Column) -> list[Column]:
        as_long = F.when(column.rlike(INTEGER_PATTERN), column).try_cast("long")
        as_boolean = F.when(F.lower(column).isin("true", "false"), column).try_cast(
            "boolean"
        )
        return [
            as_long,
            parse_real_number(column),
            as_boolean,
            lenient_time(column),
            column,
        ]

    def find_cast_index(column: Column) -> Column:
        all_parsed = (
            F.count(candidate) == F.count(column)
            for candidate in candidate_casts(column)
        )
        return F.when(
            F.count(column) > 0, F.array_position(F.array(*all_parsed), True) - 1
        ).otherwise(-1)

    if not names:
        return df
    cast_indices = df.agg(
        *(find_cast_index(column_named(name)) for name in names)
    ).first()
    return df.withColumns(
        {n: candidate_casts(column_named(n))[i] for n, i in zip(names, cast_indices)}
    )


def csv_landing(spark: SparkSession, dataset: str, path: str) -> CsvFolder:
    """Return a dataset's landing folder. Orders keep extra columns to allow schema evolution."""
    extra_columns_mode = "infer" if dataset == "orders" else "drop"
    return CsvFolder(spark, path, schemas.DATASETS[dataset], extra_columns_mode)


# Returns the landing area for "orders", "inventory", "status" or "gps".
LandingFactory = Callable[[str], Landing]
