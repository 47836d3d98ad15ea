"""Deployment configuration (sources, sinks and lake paths), loaded from a TOML file."""

import os
import re
import tomllib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waybill.lake import Lake
from waybill.sinks.topics import TopicSink
from waybill.sources.databases import read_documents, read_relational_table
from waybill.sources.topics import read_topic
from waybill.sources.uploads import read_uploads

READERS = {
    "orders": read_relational_table,
    "inventory": read_documents,
    "status": read_topic,
    "gps": read_topic,
    "uploads": read_uploads,
}


class Deployment:
    """A data lake with its configured sources and sinks.

    The ``[lake]`` section supplies the arguments for ``Lake``, ``[sources.<name>]`` for that
    source's reader in ``READERS``, and ``[sinks.<topic>]`` for ``TopicSink``.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        self.spark, self._settings = spark, settings
        self.lake = Lake(spark, **self._section("lake"))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Deployment":
        with open(path, "rb") as file:
            return cls(spark, tomllib.load(file))

    def source(self, name: str) -> DataFrame:
        return READERS[name](self.spark, **self._section("sources", name))

    def sink(self, topic: str) -> TopicSink:
        return TopicSink(**self._section("sinks", topic))

    def _section(self, *names: str) -> dict[str, Any]:
        section = self._settings
        for name in names:
            if name not in section:
                raise ValueError(
                    f"The configuration has no [{'.'.join(names)}] section"
                )
            section = section[name]
        return _expand_env_vars(section)


def _expand_env_vars(value: Any) -> Any:
    """Recursively expand ``${NAME}`` environment variables, to keep secrets out of the config."""
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
