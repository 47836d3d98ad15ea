"""Data lake layout and dataset path resolution."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from waybill.session import configure
from waybill.sinks.curated import CuratedFolder
from waybill.sources.landing import CsvFolder, csv_landing


@dataclass(frozen=True)
class Lake:
    """Resolves dataset paths to ``<root>/<zone>/<dataset>`` unless overridden.

    The zones are landing, curated, tables, quarantine and checkpoints. ``overrides`` maps keys
    such as ``landing/orders`` to custom paths.
    """

    spark: SparkSession
    root: str
    overrides: Mapping[str, str] = field(default_factory=dict)
    curated_format: str = "csv"

    def __post_init__(self) -> None:
        configure(self.spark)

    def folder(self, zone: str, dataset: str) -> str:
        return self.overrides.get(f"{zone}/{dataset}", f"{self.root}/{zone}/{dataset}")

    def landing(self, dataset: str) -> CsvFolder:
        return csv_landing(self.spark, dataset, self.folder("landing", dataset))

    def curated(self, dataset: str, compressed: bool = False) -> CuratedFolder:
        folder = self.folder("curated", dataset)
        return CuratedFolder(self.spark, folder, self.curated_format, compressed)
