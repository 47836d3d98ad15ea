"""Publish messages to topics."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class TopicSink:
    """A message sink backed by a Spark connector, such as ``kafka``, or ``text`` for JSON Lines."""

    connector: str
    options: Mapping[str, str]
    payload_column: str = "value"

    def publish(self, messages: DataFrame) -> None:
        """Send each ``payload`` as one UTF-8 message, with no key or attributes."""
        self._values(messages).write.save(
            format=self.connector, mode="append", **self.options
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that sends messages in the same format as ``publish``."""
        return (
            self._values(messages)
            .writeStream.format(self.connector)
            .options(**self.options)
        )

    def _values(self, messages: DataFrame) -> DataFrame:
        wire_type = "string" if self.connector == "text" else "binary"
        return messages.select(
            F.col("payload").cast(wire_type).alias(self.payload_column)
        )
