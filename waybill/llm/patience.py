"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise


def common_blocks(target: Sequence[int], source: Sequence[int]) -> list[range]:
    """Return the index ranges of ``target`` that align with a contiguous block of ``source``."""
    matches = enumerate(align(target, source))
    runs = groupby(
        matches, key=lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    )
    positions = ([i for _, (i, _) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in positions]


def moved_blocks(
    target: Sequence[int], source: Sequence[int], aligned: list[range]
) -> list[range]:
    """Return the ranges of ``target`` outside ``aligned`` that occur elsewhere in ``source``.

    A single alignment cannot capture reordered or duplicated blocks. Unmatched lines are used as
    anchors, least frequent first, and each is extended in both directions while the lines match.
    """
    positions, counts = _index_occurrences(source)
    unmatched = {i for i, line in enumerate(target) if line in counts}.difference(
        *aligned
    )

    def can_extend(i: int, shift: int) -> bool:
        return (
            i in unmatched
            and 0 <= i + shift < len(source)
            and target[i] == source[i + shift]
        )

    blocks = []
    for anchor in sorted(unmatched, key=lambda i: (counts[target[i]], i)):
        if anchor not in unmatched:
            continue
        start, end, shift = anchor, anchor + 1, positions[target[anchor], 1] - anchor
        while can_extend(start - 1, shift):
            start -= 1
        while can_extend(end, shift):
            end += 1
        blocks.append(range(start, end))
        unmatched.difference_update(blocks[-1])
    return blocks


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Return the index pairs of matching lines, increasing in both sequences.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    lines unique to both sides is matched, and the remaining gaps are aligned in the same way.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        lis = _longest_increasing_subsequence(
            _find_anchors(a[a_start:a_end], b[b_start:b_end])
        )
        if anchors := [(a_start + i, b_start + j) for i, j in lis]:
            matches += anchors
            bounds = pairwise([(a_start - 1, b_start - 1), *anchors, (a_end, b_end)])
            gaps += [
                (i + 1, next_i, j + 1, next_j) for (i, j), (next_i, next_j) in bounds
            ]
    return sorted(matches)


def _find_anchors(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pair lines that occur once on each side, falling back to pairing by occurrence number."""
    (index_a, count_a), (index_b, count_b) = _index_occurrences(a), _index_occurrences(
        b
    )
    pairs = [
        (i, index_b[occurrence])
        for occurrence, i in index_a.items()
        if occurrence in index_b
    ]
    return [(i, j) for i, j in pairs if count_a[a[i]] == count_b[a[i]] == 1] or pairs


def _index_occurrences(
    lines: Sequence[int],
) -> tuple[dict[tuple[int, int], int], Counter]:
    positions, counts = {}, Counter()
    for position, line in enumerate(lines):
        counts[line] += 1
        positions[line, counts[line]] = position
    return positions, counts


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
