"""Join-free lookups between a dataset's snapshot numbers and timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class SnapshotCalendar:
    """Maps 1-based snapshot numbers to timestamps, given as ascending epoch seconds."""

    def __init__(self, epoch_seconds: Sequence[int]):
        self.last_number = len(epoch_seconds)
        self._times = F.from_json(F.lit(str(list(epoch_seconds))), "array<bigint>")

    def time_of(self, number: Column) -> Column:
        """Return a snapshot's timestamp, or null if the number is out of range."""
        return F.timestamp_seconds(F.get(self._times, number - 1))

    def number_at(self, time: Column) -> Column:
        """Binary search for the latest snapshot number at or before ``time``; 0 if none exists."""
        strides = [
            2**power for power in reversed(range(self.last_number.bit_length() + 1))
        ]

        def advance(acc: Column, stride: Column) -> Column:
            return F.when(self.time_of(acc + stride) <= time, acc + stride).otherwise(
                acc
            )

        return F.aggregate(F.lit(strides), F.lit(0), advance)
