"""Document fingerprinting using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64
from waybill.llm.batches import text_of, with_batch_columns
from waybill.operators.rows import first_per_key
from waybill.operators.skew import lookup_join

FINGERPRINT_TYPE = "struct<hashes: array<long>, positions: array<int>>"

# Long texts are processed in blocks of windows. The position within a block is packed into the
# low bits of a 64-bit key, leaving the upper 48 bits for the hash.
_POSITION_BITS = 16
_BLOCK_WINDOWS = 2 ** (_POSITION_BITS - 1)
_MAX_POSITION = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum hash in each sliding ``window`` of n-grams of ``gram_chars`` code points.

    Texts with a common substring of ``gram_chars + window - 1`` code points share a selected hash.
    """

    gram_chars: int = 20
    window: int = 31

    def __post_init__(self) -> None:
        if self.gram_chars < 1 or not 1 <= self.window <= _BLOCK_WINDOWS:
            raise ValueError(
                f"A gram needs a character, and a window 1 to {_BLOCK_WINDOWS} grams"
            )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the hash base and of its modular inverse, modulo 2**64."""
        bases = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        return tuple(
            np.cumprod(np.full(_MAX_POSITION + self.gram_chars, base)) for base in bases
        )

    def gram_hashes(self, block: str) -> np.ndarray:
        """Compute the rolling polynomial hash of each n-gram using prefix sums."""
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4") + 1
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
        ngram_size = min(self.gram_chars, len(code_points))
        ngram_sums = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        return mix64(ngram_sums * inverse_powers[: len(ngram_sums)]) >> _POSITION_BITS

    def fingerprint(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions, breaking ties by rightmost position."""
        if not text:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        overlap = self.gram_chars + self.window - 2
        hashes, positions = [], []
        for start in range(0, max(len(text) - overlap, 1), _BLOCK_WINDOWS):
            block_hashes = self.gram_hashes(
                text[start : start + _BLOCK_WINDOWS + overlap]
            )
            min_indices = self._window_minima(block_hashes)
            hashes.append(block_hashes[min_indices])
            positions.append(min_indices + start)
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        is_new = is_run_start(positions)
        return hashes[is_new].view(np.int64), positions[is_new]

    def _window_minima(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes << _POSITION_BITS | _MAX_POSITION - np.arange(
            len(hashes), dtype=np.uint64
        )
        width, window = 1, min(self.window, len(hashes))
        while width < window:
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return (~keys[is_run_start(keys)] & _MAX_POSITION).astype(np.int32)


def with_fingerprints(
    docs: DataFrame, winnowing: Winnowing = Winnowing(), **text_columns: str
) -> DataFrame:
    """Add a fingerprint column per ``output="input"`` keyword (default: ``fingerprint="text"``).

    A fingerprint contains ``hashes`` and their 0-based code point ``positions``. Text shorter than
    a window or n-gram is treated as a single one, so only empty or null text has no hashes.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    def winnow(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*map(winnowing.fingerprint, texts.to_pylist()))
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    schema_ddl = ", ".join(f"`{name}` {FINGERPRINT_TYPE}" for name in text_columns)
    texts = map(text_of, text_columns.values())
    return with_batch_columns(
        docs, schema_ddl, lambda *batch: list(map(winnow, batch)), *texts
    )


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    union_size = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_first_occurrences(fingerprints_df: DataFrame) -> DataFrame:
    """Find selected n-grams that also occur in an earlier document (one with a lower ``doc_id``).

    Each row has the ``doc_id`` and ``position`` of a selected n-gram, and the ``source_id`` and
    ``source_position`` where it was first selected.
    """
    hashes_df = fingerprints_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.inline(F.arrays_zip("fingerprint.hashes", "fingerprint.positions")).alias(
            "hash", "position"
        ),
    )
    first_occurrences_df = first_per_key(hashes_df, ["hash"], ["doc_id", "position"])
    sources_df = first_occurrences_df.toDF("source_id", "hash", "source_position")
    return (
        lookup_join(hashes_df, sources_df, "hash")
        .filter("source_id < doc_id")
        .drop("hash")
    )
