"""Byte-level BPE tokenization using a ``tokenizers`` file."""

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waybill.llm.arrays import build_byte_lookup
from waybill.llm.batches import text_of
from waybill.llm.chunks import ChunkTokenCache, broadcast_file, is_space_after_word

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = build_byte_lookup(_PUNCTUATION.encode())
_IS_LETTER = build_byte_lookup(string.ascii_letters.encode())
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Latin, Greek and Cyrillic letters that are classified the same in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+")
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def encode_byte_pairs(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int | None = None,
    max_chunks: int = 750_000,
) -> DataFrame:
    """Tokenize each text, adding binary ``ids`` (ending in ``end_id``, if set) and ``n_tokens``.

    The IDs exactly match ``Tokenizer.encode(text, add_special_tokens=False)``. Non-standard
    tokenizers receive each text as a single chunk. ``max_chunks`` limits the per-task cache size.
    """
    tokenizer_json = broadcast_file(docs.sparkSession, tokenizer_path)
    by_word = _uses_standard_pretokenizer(json.loads(tokenizer_json.value))
    encoder = _BytePairChunkEncoder(
        tokenizer_json, by_word, max_chunks if by_word else 0
    )
    return encoder.with_ids(docs, text_of(), after=[] if end_id is None else [end_id])


def _uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether text is passed unmodified to the standard ByteLevel pre-tokenizer."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        config["normalizer"] is None
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" " + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


class _BytePairChunkEncoder(ChunkTokenCache):
    """Splits at guaranteed ByteLevel boundaries: between a word and a space or punctuation mark."""

    def __init__(self, tokenizer_json: Broadcast, by_word: bool, max_chunks: int):
        super().__init__(max_chunks)
        self._definition = tokenizer_json
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = is_space_after_word(data, _WHITE_SPACE)
        punctuation_indices = np.flatnonzero(_IS_PUNCTUATION.take(data))
        is_boundary[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
        return is_boundary & self._by_word

    def segment(self, chunks: list[str]) -> list[list[int]]:
        tokenizer = self._tokenizer
        apply_merges = self._tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> list[int]:
            # Plain words can skip pre-tokenization, which takes twice as long as the BPE merges.
            if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(chunk):
                byte_level_text = (
                    chunk.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                return [token.id for token in apply_merges(byte_level_text)]
            return tokenizer.encode(chunk, add_special_tokens=False).ids

        return list(map(encode_chunk, chunks))
