"""Word shingling and circulant MinHash signatures (Li and Li, 2021)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    is_run_start,
    mix64,
    split_words,
)

_SHINGLES_PER_STEP = 512


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    pad_positions = np.repeat(offsets[1:], shingle_words - 1)
    word_hashes = np.insert(hash_strings(words), pad_positions, 0)
    shingles = word_hashes.copy()
    for shift in range(1, shingle_words):
        shingles *= GOLDEN_GAMMA
        shingles[:-shift] += word_hashes[shift:]

    sets = []
    for row, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + row * (shingle_words - 1)
        count = max(
            word_end - word_start - shingle_words + 1, min(word_end - word_start, 1)
        )
        sorted_shingles = np.sort(shingles[start : start + count])
        sets.append(sorted_shingles[is_run_start(sorted_shingles)])
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with two permutations: one permutes the input, the other is shifted for each hash.

    Two sets with Jaccard similarity ``s`` share no LSH band with probability
    ``(1 - s**band_rows)**bands``. With the defaults, that is 3e-7 at 0.75 and 2e-10 at 0.8.
    """

    bands: int = 56
    band_rows: int = 5
    universe_bits: int = 20
    seed: int = 1

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        # Unlike the newer generators, RandomState is reproducible across NumPy versions.
        rng = np.random.RandomState(self.seed)
        size = 2**self.universe_bits
        return rng.permutation(size).astype(np.int32), rng.permutation(size).astype(
            np.int32
        )

    @cached_property
    def _shifted(self) -> np.ndarray:
        """A view whose row ``i`` holds the second permutation at ``i`` for each circular shift."""
        num_hashes = self.bands * self.band_rows
        wrapped = np.pad(self.permutations[1], (0, num_hashes - 1), "wrap")
        return sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.permutations[0][shingles >> (64 - self.universe_bits)]
        min_hashes = np.full(
            self.bands * self.band_rows, 2**self.universe_bits, np.int32
        )
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            values = self._shifted[indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Hash each band with its index into an LSH bucket key, per set (row) and band (column)."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sets), 1))
        for row in range(self.band_rows):
            keys = mix64(keys * GOLDEN_GAMMA + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)
