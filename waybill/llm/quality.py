"""Quality rules that reject short and repetitive documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm import arrays
from waybill.llm.batches import text_of, with_batch_columns
from waybill.llm.suffix_arrays import maximal_repeats, merge_spans

_IS_SYMBOL = arrays.build_byte_lookup(b"#*$%&|<>")
_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. Repeats of ``min_repeat_words`` or more may together cover at most
    ``max_covered_fraction`` of the characters in words, and none may exceed ``max_repeat_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` (passes all rules) flags.

    Words are split on ASCII whitespace and compared exactly. A text with no words scores 0 on
    every metric and fails the base rules.

    - ``n_words``, ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in trigrams that occur at least twice
    - ``repeat_spans``: merged long repeats, including first occurrences, as ``[start, end)`` word
      offsets; ``covered_chars`` and ``covered_fraction`` give their character coverage
    - ``longest_repeat``: length in words of the longest repeated sequence
    """
    metrics_df = with_batch_columns(
        docs,
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, rules.min_repeat_words),
        text_of(),
    )
    n_words = F.col("n_words")
    coverage = F.col("covered_chars") / F.greatest("word_chars", F.lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    repeats_ok = (coverage <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": base_failed,
            "kept": ~base_failed & repeats_ok,
        }
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> tuple:
    data, byte_offsets = arrays.to_ragged_bytes(texts)
    words, offsets = arrays.split_words(texts)
    char_offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    # Symbol ids are disjoint across texts, so one suffix array covers the whole batch.
    starts, ends = maximal_repeats(
        _encode_symbols(words, arrays.offsets_to_row_indices(offsets))
    )

    def merge_repeats(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_long = ends - starts >= min_words
        start, end = merge_spans(starts[is_long], ends[is_long])
        return start, end, np.searchsorted(start, offsets)

    start, end, span_offsets = merge_repeats(_WINDOW_WORDS)
    repeat_words = arrays.reduce_rows(np.add, end - start, span_offsets)
    start, end, span_offsets = merge_repeats(min_repeat_words)
    text_start = offsets[arrays.offsets_to_row_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return (
        np.diff(offsets),
        np.diff(char_offsets[offsets]),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), byte_offsets)),
        _count_duplicate_lines(texts),
        repeat_words,
        arrays.reduce_rows(
            np.add, char_offsets[end] - char_offsets[start], span_offsets
        ),
        arrays.reduce_rows(np.maximum, ends - starts, np.searchsorted(starts, offsets)),
        pa.ListArray.from_arrays(span_offsets, spans),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = np.asarray(
        pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    )
    row_indices = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    symbols = np.sort(_encode_symbols(lines.flatten().filter(is_nonblank), row_indices))
    return np.bincount(row_indices[~arrays.is_run_start(symbols)], minlength=len(texts))


def _encode_symbols(strings: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Assign a unique integer id to each distinct (row, string) pair, increasing by row."""
    encoded = strings.dictionary_encode()
    return row_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
