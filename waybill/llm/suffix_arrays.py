"""Repeated substring detection using a suffix array and longest common prefix (LCP) array."""

import numpy as np

from waybill.llm.arrays import is_run_start


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next in sorted order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks saved for
    each power of two are then used to compute the LCP lengths by binary lifting.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.full(size + 1, -1, np.int32)
    ranks_by_power = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        is_first = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        next_rank = rank[suffixes + 2 ** len(ranks_by_power)]
        keys = rank[suffixes].astype(np.int64) * (size + 1) + next_rank
        ranks_by_power.append(rank.copy())

    lcp = np.zeros(max(size - 1, 0), np.int64)
    candidates = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[candidates]
    right = order[candidates + 1]
    for power, rank in reversed(list(enumerate(ranks_by_power))):
        step = (rank[left] == rank[right]) * 2**power
        left, right = left + step, right + step
    lcp[candidates] = left - order[candidates]
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated spans not contained in another.

    The longest repeat starting at a position is the larger of its suffix's LCPs with its two
    neighbours in the suffix array. Occurrences may overlap.
    """
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[order[1:]] = lcp
    repeat_lengths[order[:-1]] = np.maximum(repeat_lengths[order[:-1]], lcp)
    starts = np.flatnonzero(repeat_lengths)
    ends = starts + repeat_lengths[starts]
    is_maximal = is_run_start(ends)
    return starts[is_maximal], ends[is_maximal]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, given ascending starts and ends. Adjacent spans are not merged."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
