"""Full-refresh output folders at fixed paths, readable by any standard CSV or Parquet reader."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, Folder, literal_path
from waybill.sinks.snapshots import format_timestamp

_METADATA_FILE = "_table.json"
_WRITE_OPTIONS = {"csv": CSV_WRITE_OPTIONS}
# Use a null sentinel that never occurs, so only unquoted empty fields are null and "" is preserved.
_READ_OPTIONS = {"csv": {**CSV_READ_OPTIONS, "nullValue": "\0null\0"}}


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield a staging folder that replaces ``path`` if the ``with`` block succeeds.

    Nothing is deleted: the old contents are archived in a sibling ``_previous`` folder.
    """
    parent_path, _, name = Folder(spark, path).qualified_path().rpartition("/")
    parent = Folder(spark, parent_path)
    version = f"{name}/{format_timestamp()}-{uuid.uuid4().hex[:8]}"
    yield Folder(spark, parent / f"_drafts/{version}")
    if parent.exists(name):
        parent.move(name, f"_previous/{version}")
    parent.move(f"_drafts/{version}", name)


class CuratedFolder:
    """A folder of CSV or Parquet files containing only the current rows of a table.

    A hidden metadata file stores the row count and the schema, which CSV does not preserve.
    If ``compressed`` is set, CSV part files are written as ``.csv.gz``; reads handle both forms.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "csv",
        compressed: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._codec = (
            {"compression": "gzip"} if compressed and file_format == "csv" else {}
        )

    def __str__(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self._folder.exists(_METADATA_FILE)

    def row_count(self) -> int:
        return self._description()["rows"]

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._description()["schema"])
        options = _READ_OPTIONS.get(self._format, {})
        return self.spark.read.load(
            literal_path(str(self)), self._format, schema, **options
        )

    def replace(self, df: DataFrame) -> int:
        """Replace the contents with ``df`` and return the row count. A failed write changes nothing."""
        observation = Observation()
        options = _WRITE_OPTIONS.get(self._format, {})
        with replacing(self.spark, str(self)) as staging:
            observed = df.observe(observation, F.count("*").alias("rows"))
            observed.write.save(staging.path, self._format, **options, **self._codec)
            metadata = observation.get | {"schema": df.schema.jsonValue()}
            staging.create(_METADATA_FILE, json.dumps(metadata))
        return observation.get["rows"]

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self}")
        return json.loads(next(self._folder.lines(_METADATA_FILE)))
