"""Dense feature extraction for the toxicity classifier."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import reduce_rows, offsets_to_row_indices, split_words

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself youre du dich dir dein deine euch tu toi vous votre tú usted ustedes"
).split()
# Leetspeak characters that replace letters in obfuscated spellings.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Minimum word evidence, in nats, for each nested lexicon tier.
EVIDENCE_THRESHOLDS = (3, 6, 12, 24)
PROXIMITY_WINDOW_WORDS = 5

_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
# Added to the word count so that a single word cannot inflate the rates of a very short text.
_SMOOTHING_WORDS = 20


class Lexicon(NamedTuple):
    """Normalized words and their toxicity evidence, as a matrix of shape (versions, words)."""

    words: pa.Array
    evidence: np.ndarray


class _TokenizedBatch:
    """Dictionary-encoded words of a batch of texts, so each distinct spelling is processed once."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = split_words(texts)
        encoded = words.dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        self.bare = pc.utf8_trim(self.spellings, _PUNCTUATION)
        lower = pc.utf8_lower(self.bare)
        non_alpha = pc.invert(pc.utf8_is_alpha(lower))
        self.plain = pc.replace_with_mask(
            lower, non_alpha, _deobfuscate(lower.filter(non_alpha))
        )
        self.is_disguised = np.asarray(pc.and_(non_alpha, pc.utf8_is_lower(lower)))

    def per_text(self, values_by_spelling: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values_by_spelling[self.spelling], self.offsets)


def normalized_words(texts: pa.Array) -> pa.Array:
    """Return each text's words, lowercased, trimmed of punctuation and deobfuscated."""
    words = _TokenizedBatch(texts)
    return pa.ListArray.from_arrays(words.offsets, words.plain.take(words.spelling))


def extract_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one feature vector per text, using that text's lexicon version from ``versions``.

    The features are the hit count and density for each lexicon tier; the evidence density and
    maximum; and the rates of second-person words, hits near a second-person word, all-caps words,
    punctuation, exclamation marks, obfuscated words and obfuscated hits.
    """
    words = _TokenizedBatch(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    smoothed_len = np.diff(words.offsets) + _SMOOTHING_WORDS

    lexicon_ids = (
        pc.index_in(words.plain, lexicon.words).fill_null(-1).to_numpy()[words.spelling]
    )
    hits = np.flatnonzero(lexicon_ids >= 0)
    evidence = lexicon.evidence[versions[row_indices[hits]], lexicon_ids[hits]]
    hits, evidence = hits[evidence > 0], evidence[evidence > 0]
    hit_offsets = np.searchsorted(hits, words.offsets)
    tier_hits = [
        reduce_rows(np.add, evidence >= cutoff, hit_offsets)
        for cutoff in EVIDENCE_THRESHOLDS
    ]

    is_second_person = np.asarray(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    pronoun_indices = np.flatnonzero(is_second_person[words.spelling])
    start = np.maximum(hits - PROXIMITY_WINDOW_WORDS, words.offsets[row_indices[hits]])
    end = np.minimum(
        hits + PROXIMITY_WINDOW_WORDS + 1, words.offsets[row_indices[hits] + 1]
    )
    is_targeted = np.searchsorted(pronoun_indices, start) < np.searchsorted(
        pronoun_indices, end
    )

    trimmed_len = pc.utf8_length(words.bare).to_numpy()
    counts = [
        *tier_hits,
        reduce_rows(np.add, np.minimum(evidence, EVIDENCE_THRESHOLDS[-1]), hit_offsets),
        words.per_text(is_second_person),
        reduce_rows(np.add, is_targeted, hit_offsets),
        words.per_text(np.asarray(pc.utf8_is_upper(words.bare)) & (trimmed_len > 1)),
        words.per_text(pc.utf8_length(words.spellings).to_numpy() - trimmed_len),
        words.per_text(pc.count_substring(words.spellings, "!").to_numpy()),
        words.per_text(words.is_disguised),
        reduce_rows(np.add, words.is_disguised[words.spelling[hits]], hit_offsets),
    ]
    max_evidence = reduce_rows(np.maximum, evidence, hit_offsets)
    return np.column_stack(
        [*tier_hits, max_evidence, *(count / smoothed_len for count in counts)]
    )


def _deobfuscate(words: pa.Array) -> pa.Array:
    for leet_char, letter in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring(words, leet_char, letter)
    return pc.replace_substring_regex(words, r"[^\pL\pM]+", "")
