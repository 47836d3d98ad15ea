"""Tokenization backed by a cache of distinct chunks.

When tokens cannot span words, a text's token IDs are the concatenation of its words' IDs. Most
words repeat, so each distinct word is tokenized once and its IDs are reused for every occurrence.

Token IDs are packed into one binary value of little-endian unsigned 32-bit integers, matching the
training shard format. Use ``unpack_token_ids`` to convert them to an array.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import from_ragged_bytes, to_ragged_bytes
from waybill.llm.batches import with_batch_columns

ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 2000
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())


def packed_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def count_token_ids(ids: Column | str) -> Column:
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack binary token IDs into an array of integers."""

    def parse_id(digits: Column) -> Column:
        return F.conv(
            F.regexp_replace(digits, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("long")

    return F.transform(F.regexp_extract_all(F.hex(ids), F.lit(".{8}"), 0), parse_id)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve ``name`` against ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a vocabulary file's contents, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class ChunkTokenCache(ABC):
    """Per-task cache of the token IDs for each distinct chunk.

    A corpus-wide lookup table would shuffle every word out and back, moving several times the
    size of the text. A task-local cache needs no shuffle. The cache is cleared when full, which
    costs time but does not affect the output.
    """

    def __init__(self, max_chunks: int):
        self._max_chunks = max_chunks
        self._chunks = self._ids = _EMPTY_BINARY_ARRAY

    @abstractmethod
    def is_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are preceded by a guaranteed token boundary."""

    @abstractmethod
    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Return the token IDs for each chunk."""

    def with_ids(
        self,
        docs: DataFrame,
        text: Column,
        before: Sequence[int] = (),
        after: Sequence[int] = (),
    ) -> DataFrame:
        """Add token ``ids``, with prefix ``before`` and suffix ``after``, and ``n_tokens``."""
        encoded = with_batch_columns(
            docs, "ids binary", lambda texts: [self.encode(texts)], text
        )
        ids = F.concat(F.lit(packed_ids(before)), "ids", F.lit(packed_ids(after)))
        return encoded.withColumn("ids", ids).withColumn(
            "n_tokens", count_token_ids("ids")
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a batch as packed token IDs."""
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = np.append(self.is_cut(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._enter(from_ragged_bytes(data, chunk_offsets))
        ids, id_offsets = to_ragged_bytes(self._ids.take(cache_indices))
        return from_ragged_bytes(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _enter(self, chunks: pa.Array) -> pa.Array:
        """Tokenize and cache any unseen chunks, then return the cache index of every chunk."""
        if len(self._chunks) > self._max_chunks:
            self._chunks = self._ids = _EMPTY_BINARY_ARRAY
        # Dictionary encoding assigns indices in first-seen order, so cached chunks keep theirs.
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks, ids = encoded.dictionary, [self._ids]
        for start in range(num_cached, len(self._chunks), _CHUNKS_PER_CALL):
            uncached = self._chunks.slice(start, _CHUNKS_PER_CALL).cast(
                pa.large_string()
            )
            id_lists = pa.array(
                self.segment(np.asarray(uncached).tolist()), pa.list_(pa.uint32())
            )
            id_bytes = np.asarray(id_lists.values, ID_TYPE).view(np.uint8)
            ids.append(
                from_ragged_bytes(
                    id_bytes, id_lists.offsets.to_numpy() * ID_TYPE.itemsize
                )
            )
        self._ids = pa.concat_arrays(ids)
        return encoded.indices[num_cached:]


def is_space_after_word(data: np.ndarray, whitespace: str) -> np.ndarray:
    """Return a mask of the spaces that are not preceded by a character in ``whitespace``.

    Characters are matched on their last two bytes, giving rare false negatives but no false
    positives.
    """
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for *leading, last in (char.encode() for char in whitespace):
        is_whitespace_suffix[leading[-1] if leading else slice(None), last] = True
    is_space = data == ord(" ")
    indices = np.flatnonzero(is_space)
    padded = np.pad(data, (2, 0))
    is_space[indices] = ~is_whitespace_suffix[padded[indices], padded[indices + 1]]
    return is_space
