import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import table
from waybill.llm import queries
from waybill.llm.chunks import unpack_token_ids, packed_ids, resolve_tokenizer_path
from waybill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(bin_items[:-1])
        swap_candidates = [length for length in remaining if 6 * length > capacity]
        if pairs := [
            pair
            for pair in combinations(swap_candidates, 2)
            if bin_items[-1] < sum(pair) <= swap_capacity
        ]:
            remaining = sorted([*remaining, bin_items.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                bin_items.append(length)
                remaining.remove(length)
        bins.append(sorted(bin_items))
    return bins


def get_planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, n_bins in plan for _ in range(n_bins)
    ]


def assert_no_gaps(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 20), max_size=40), st.integers(20, 45))
def test_plan_matches_reference_bin_packing(lengths, capacity):
    assert get_planned_bins(lengths, capacity) == reference_bin_packing(
        lengths, capacity
    )


def test_swapping_one_piece_for_two_reduces_sequence_count():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    plan = best_two_fit(histogram, 1024)
    assert len(plan) < 5 * 1024
    assert sum(pattern.total() * n_bins for pattern, n_bins in plan) == sum(
        histogram.values()
    )


def test_documents_round_trip_through_packed_sequences(spark, many_tasks):
    sizes = [1, 7, 8, 9, 16, 17, 300, *[3] * 40]
    token_ids = [
        list(range(1000 * doc_id, 1000 * doc_id + size))
        for doc_id, size in enumerate(sizes)
    ]
    encoded_df = table(
        spark, enumerate(map(packed_ids, token_ids)), "doc_id long, ids binary"
    )
    packed_df = pack_pieces(split_into_pieces(encoded_df, 8), 8)
    pieces = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequences = dict(
        assemble_sequences(packed_df)
        .select("sequence_id", unpack_token_ids("ids"))
        .collect()
    )
    assert assert_no_gaps(pieces, 8) == len(sequences)
    reconstructed = [[] for _ in token_ids]
    for row in pieces:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 8
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == token_ids


def test_nulls_duplicate_rows_column_collisions_and_empty_tables(spark):
    schema = "doc_id long, ids binary, piece string, length string, offset string, row string"
    rows = [(None, packed_ids([1, 2]), *"abcd")] * 3 + [
        (1, None, *"abcd"),
        (2, b"", *"abcd"),
    ]
    pieces_df = split_into_pieces(table(spark, rows, schema), 4)
    packed_rows = pack_pieces(pieces_df, 4).collect()
    assert assert_no_gaps(packed_rows, 4) == 2
    assert [(row.piece, row.length, row.row) for row in packed_rows] == [
        (0, 2, "d")
    ] * 3
    assert pack_pieces(pieces_df.limit(0), 4).count() == 0
    with pytest.raises(ValueError, match="length from 1 to 1"):
        pack_pieces(pieces_df, 1)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER))
    )
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            checksum = zlib.crc32(packed_ids(token_ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    pieces = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 1024)
    assert assert_no_gaps(pieces, 1024) <= 1.005 * min_sequences
