"""SentencePiece encoding and decoding, with a per-word token cache for encoding."""

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waybill.llm.batches import text_of, with_batch_columns
from waybill.llm.chunks import (
    ID_TYPE,
    ChunkTokenCache,
    broadcast_file,
    is_space_after_word,
)

SPACE_MARKER = "▁"


def encode_pieces(
    docs: DataFrame, model_file: str | Path, max_chunks: int = 750_000
) -> DataFrame:
    """Tokenize each text, adding binary ``ids`` (including BOS and EOS) and ``n_tokens``.

    The ids match SentencePiece's output exactly; an empty or null text yields only BOS and EOS. If
    the model's pieces can span words, each text is encoded as a single chunk. ``max_chunks``
    limits the cache size per task.
    """
    model = broadcast_file(docs.sparkSession, model_file)
    processor = SentencePieceProcessor(model_proto=model.value)
    by_word = splits_at_markers(processor)
    chunker = _WordChunker(_LazyProcessor(model), by_word, max_chunks if by_word else 0)
    # Prepend a space so the first word also gets a marker. Empty texts have no word to mark.
    prefixed = F.when(
        F.octet_length("text") > 0, F.concat(F.lit(" "), text_of())
    ).otherwise("")
    bos, eos = (
        [id_] if id_ >= 0 else [] for id_ in (processor.bos_id(), processor.eos_id())
    )
    return chunker.with_ids(docs, prefixed, bos, eos)


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode the binary ``ids`` into a ``decoded`` column; null ids yield an empty string."""
    processor = _LazyProcessor(broadcast_file(encoded.sparkSession, model_file))

    def decode(batch: pa.Array) -> list:
        id_lists = (
            np.frombuffer(ids or b"", ID_TYPE).tolist() for ids in batch.to_pylist()
        )
        return [[processor.loaded.decode(ids) if ids else "" for ids in id_lists]]

    return with_batch_columns(encoded, "decoded string", decode, "ids")


def splits_at_markers(processor: SentencePieceProcessor) -> bool:
    """Check that normalization only adds space markers and no piece crosses a word boundary."""
    probe = " A  ﬁ\t é "
    if processor.normalize(probe) != SPACE_MARKER + probe.replace(" ", SPACE_MARKER):
        return False
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
    return SPACE_MARKER in pieces and not any(map(spans_words, pieces))


class _LazyProcessor:
    """A SentencePiece processor that each task loads lazily from the broadcast model."""

    def __init__(self, model: Broadcast):
        self._model = model

    @cached_property
    def loaded(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)


class _WordChunker(ChunkTokenCache):
    """Chunks text into words with all leading spaces, since a run of markers can be one piece."""

    def __init__(self, processor: _LazyProcessor, by_word: bool, max_chunks: int):
        super().__init__(max_chunks)
        self._processor = processor
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = super().encode(texts)
        # Arrow's pool retains the memory each batch frees. Release it, since decoding may need a
        # second Python worker.
        pa.default_memory_pool().release_unused()
        return ids

    def is_cut(self, data: np.ndarray) -> np.ndarray:
        return is_space_after_word(data, " " + SPACE_MARKER) & self._by_word

    def segment(self, chunks: list[str]) -> list[list[int]]:
        processor = self._processor.loaded
        # SentencePiece restores the stripped leading marker, unless the input is empty.
        id_lists = processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        marker_ids = [processor.piece_to_id(SPACE_MARKER)]
        return [
            marker_ids if chunk == " " else ids for chunk, ids in zip(chunks, id_lists)
        ]
