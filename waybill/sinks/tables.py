"""Tables with atomic commits, backed by plain Parquet folders."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.files import Folder, literal_path
from waybill.operators.rows import first_per_key, column_named

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class _TableState:
    """Table state as of a commit. Active commits are ``first`` to ``last``, excluding ``failed``."""

    first: int = 1
    last: int = 0
    failed: list[int] = field(default_factory=list)
    rows_in_first: int = 0
    rows: int = 0
    schema: dict | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A Parquet table that stores each write as a commit in a new numbered subfolder.

    A commit is visible only once its commit file is written, after the data, so an interrupted job
    leaves the previous version readable. Only one writer at a time is supported.

    A commit can include notes: metadata that tracks the job's progress. They are committed
    atomically with the data, so a rerun can detect work that is already done.

    With ``keys``, an added row replaces the existing row with the same key, or is combined with it
    using the ``merge`` aggregates. ``schema`` is used to return an empty DataFrame before the first
    write; without it, reading an unwritten table raises an error.
    """

    # Compact a keyed table after MIN_ADDITIONS incremental commits if they hold more rows than the
    # base commit, and after MAX_ADDITIONS otherwise.
    MIN_ADDITIONS, MAX_ADDITIONS = 20, 500

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge: Sequence[Column] = (),
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._keys = keys
        self._merge = merge
        self._partition_by = partition_by
        self._schema, self._written = schema, None

    def __str__(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self._state().last > 0

    def notes(self) -> dict[str, Any]:
        """Return the merged notes of all commits, keeping the latest value for each key."""
        return self._state().notes

    def row_count(self) -> int:
        """Return the stored row count without a scan. Includes superseded rows until compaction."""
        return self._state().rows

    def read(self) -> DataFrame:
        return self.read_with_notes()[0]

    def read_with_notes(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the rows and notes as of the same commit."""
        state = self._state()
        if state.schema is None:
            if self._schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self}")
            return self.spark.createDataFrame([], self._schema), state.notes
        active_commits = [
            n for n in range(state.first, state.last + 1) if n not in state.failed
        ]
        schema = StructType.fromJson(state.schema)
        rows = (
            self.spark.read.schema(StructType(list(schema)).add("commit", "long"))
            .options(basePath=self._folder.path)
            .parquet(
                *(
                    literal_path(self._folder / _commit_folder_name(n))
                    for n in active_commits
                )
            )
        )
        if len(active_commits) > 1 and self._merge:
            rows = rows.groupBy(*self._keys).agg(*self._merge)
        elif len(active_commits) > 1 and self._keys:
            rows = first_per_key(rows, self._keys, [F.desc("commit")])
        return rows.select(*map(column_named, schema.names)), state.notes

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Replace the table contents with ``rows`` and return the row count."""
        return self._commit(rows, notes, is_whole=True)

    def add(self, rows: DataFrame, **notes: Any) -> int:
        """Append rows, or upsert them if the table has keys. The commit contains only these rows."""
        row_count = self._commit(rows, notes, is_whole=not self.exists())
        state = self._state()
        additions_exceed_base = state.rows > 2 * state.rows_in_first
        compaction_threshold = (
            self.MIN_ADDITIONS if additions_exceed_base else self.MAX_ADDITIONS
        )
        if self._keys and state.last - state.first >= compaction_threshold:
            self.compact()
        return row_count

    def compact(self) -> None:
        """Rewrite the table as a single commit with rebalanced file sizes."""
        self.replace(self.read().hint("rebalance", *self._partition_by))

    def superseded(self) -> list[str]:
        """List the commit folders that new readers no longer use, for a retention policy to expire."""
        base_commit = self._state().first
        return [
            self._folder / _commit_folder_name(n)
            for n in self._attempts()
            if n < base_commit
        ]

    def _attempts(self) -> list[int]:
        names = (entry.name for entry in self._folder.entries())
        return [
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        ]

    def _state(self) -> _TableState:
        # Reuse this writer's cached state to avoid a directory listing in every micro-batch.
        if self._written and not self._folder.exists(
            _commit_folder_name(self._written.last + 1)
        ):
            return self._written
        commit_files = (
            f"{_commit_folder_name(n)}/{_COMMIT_FILE}"
            for n in reversed(self._attempts())
        )
        latest = next(filter(self._folder.exists, commit_files), None)
        return (
            _TableState(**json.loads(next(self._folder.lines(latest))))
            if latest
            else _TableState()
        )

    def _commit(self, rows: DataFrame, notes: dict[str, Any], is_whole: bool) -> int:
        previous_state = self._state()
        observation = Observation()
        commit_id = previous_state.last + 1
        while self._folder.exists(_commit_folder_name(commit_id)):
            commit_id += 1
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._folder / _commit_folder_name(commit_id),
            partitionBy=list(self._partition_by) or None,
        )
        row_count = observation.get["rows"]
        base_state = (
            _TableState(first=commit_id, rows_in_first=row_count)
            if is_whole
            else previous_state
        )
        new_state = _TableState(
            first=base_state.first,
            last=commit_id,
            failed=[*base_state.failed, *range(previous_state.last + 1, commit_id)],
            rows_in_first=base_state.rows_in_first,
            rows=base_state.rows + row_count,
            schema=rows.schema.jsonValue(),
            notes=previous_state.notes | notes,
        )
        self._folder.create(
            f"{_commit_folder_name(commit_id)}/{_COMMIT_FILE}",
            json.dumps(asdict(new_state)),
        )
        self._written = new_state
        return row_count


def _commit_folder_name(commit_id: int) -> str:
    return f"commit={commit_id:010d}"
