"""Run jobs against archived data, without the source databases, topics and buckets."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics.views import Views
from waybill.files import Folder, literal_path
from waybill.lake import Lake
from waybill.session import configure, scratch_folder
from waybill.sources.landing import LandedTable, Landing
from waybill.sources.topics import read_archived_topic
from waybill.streaming.runs import StreamRun


class DataFolder:
    """A folder of Parquet tables, ``<name>.parquet``, used in place of the live sources.

    It contains ``orders_source``, ``inventory_docs``, ``<topic>_messages``, ``<dataset>_landed``
    and ``csv_files``. A missing landed table falls back to the CSV files in ``landing/<dataset>``,
    so reports can also run on a lake's root. The folder is read-only; job output is written to a
    new ``lake`` in the shared scratch folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.views = Views(self.landing)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(
                literal_path(self._locate(name))
            )
        return self._tables[name]

    def landing(self, dataset: str) -> Landing:
        if Folder(self.spark, self._locate(f"{dataset}_landed")).exists():
            return LandedTable(self.table(f"{dataset}_landed"))
        return Lake(self.spark, self.path).landing(dataset)

    def topic(self, name: str) -> DataFrame:
        return read_archived_topic(self.spark, self._locate(f"{name}_messages"))

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, scratch_folder(self.spark, "waybill"))

    def output(self, name: str) -> str:
        return self.lake.folder("tables", name)

    def drain(self) -> StreamRun:
        """Return a ``StreamRun`` that processes the whole archive and then stops."""
        return StreamRun.drain(self.lake.folder("checkpoints", "archive"))

    def _locate(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
