from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import as_multiset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.patience import align, common_blocks, moved_blocks
from waybill.llm.queries import deduplicated_lines

A, B, C, D, E, OWN = (prose(10, seed) for seed in range(6))


def reference_line_dedup(texts: dict[int, str], max_doc_freq: int = 100) -> list[str]:
    lines = {
        i: [line.strip(" \t\v\f\r") for line in text.split("\n")]
        for i, text in texts.items()
    }
    doc_ids_by_line = defaultdict(list)
    for doc_id in sorted(lines):
        for line in set(lines[doc_id]):
            doc_ids_by_line[line].append(doc_id)

    def iter_windows(doc_lines: list[str]):
        for start in (n for n, line in enumerate(doc_lines) if line):
            for stop in range(start + 1, len(doc_lines) + 1):
                if doc_lines[stop - 1] and sum(map(len, doc_lines[start:stop])) >= 30:
                    yield tuple(doc_lines[start:stop]), range(start, stop)
                if sum(map(len, doc_lines[start + 1 : stop])) >= 60:
                    break

    first_doc_by_window = {}
    for doc_id in sorted(lines):
        for window, _ in iter_windows(lines[doc_id]):
            first_doc_by_window.setdefault(window, doc_id)

    def dedup_document(doc_id: int) -> str:
        doc_lines = lines[doc_id]
        seen_lines = {
            line for line in doc_lines if line and doc_ids_by_line[line][0] < doc_id
        }
        frequent_lines = {
            line for line in seen_lines if len(doc_ids_by_line[line]) > max_doc_freq
        }

        def get_long_block_indices(blocks) -> set[int]:
            return {
                n
                for block in blocks
                if sum(len(doc_lines[n]) for n in block) >= 30
                for n in block
            }

        def get_long_run_indices(candidates: set[str]) -> set[int]:
            runs = groupby(
                (n for n, line in enumerate(doc_lines) if line),
                lambda n: doc_lines[n] in candidates,
            )
            return get_long_block_indices(
                list(run) for is_candidate, run in runs if is_candidate
            )

        phrases = {line for line in seen_lines if len(line.split()) > 1}
        boilerplate = {
            line
            for line in phrases
            if len(line) * (len(doc_ids_by_line[line]) - 1) >= 30
        }
        drop_indices = get_long_run_indices(frequent_lines) | {
            n for n, line in enumerate(doc_lines) if line in boilerplate
        }
        drop_indices |= get_long_block_indices(
            block
            for window, block in iter_windows(doc_lines)
            if first_doc_by_window[window] < doc_id
        )
        for source_id in {
            doc_ids_by_line[doc_lines[n]][0]
            for n in get_long_run_indices(seen_lines)
            if doc_lines[n] not in frequent_lines
        }:
            blocks = common_blocks(doc_lines, lines[source_id])
            drop_indices |= get_long_block_indices(
                blocks + moved_blocks(doc_lines, lines[source_id], blocks)
            )
        return "\n".join(
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in drop_indices
        )

    return list(map(dedup_document, sorted(texts)))


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_strictly_increasing_with_no_common_lines_in_gaps(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    for (i, j), (next_i, next_j) in pairwise([(-1, -1), *matches, (len(a), len(b))]):
        assert i < next_i and j < next_j
        assert not set(a[i + 1 : next_i]) & set(b[j + 1 : next_j])


@given(st.permutations(range(9)))
def test_aligns_unique_lines_by_longest_common_subsequence(a):
    lcs_lengths = []
    for value in a:
        lcs_lengths.append(
            1 + max((n for n, prev in zip(lcs_lengths, a) if prev < value), default=0)
        )
    assert len(align(a, range(9))) == max(lcs_lengths)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert common_blocks("<u...>", "[...u]") == [range(1, 2)]


@given(st.text("abcdef"), st.text("cdefgh"))
def test_aligned_and_moved_blocks_cover_each_common_line_once(later, earlier):
    blocks = common_blocks(later, earlier)
    blocks += moved_blocks(later, earlier, blocks)
    assert all(later[block.start : block.stop] in earlier for block in blocks)
    covered_indices = sorted(i for block in blocks for i in block)
    assert covered_indices == [i for i, line in enumerate(later) if line in earlier]


def test_moved_block_is_anchored_on_least_frequent_line():
    assert moved_blocks("abcd.u.", ".v.u.abcd", [range(4)]) == [range(4, 7)]


@pytest.mark.parametrize("rare_holders", [1000, 20])
def test_removes_aligned_blocks_from_later_document(spark, many_tasks, rare_holders):
    long_text = prose(120_000, 10)
    passage = prose(60, 11)
    cases = [
        (f"{A}\nok\n\n{B}\n{C}\n{D}\n{E}\n{A}",) * 2,
        (f"{OWN}\n{A}\nok\n\n  {B}\r\ntail", f"{OWN}\ntail"),
        (f"{E}\nmoved\n{B}\n{C}\n{D}\ntwice\n{B}", "moved\ntwice"),
        ("by chance\nok\nonly",) * 2,
        (long_text,) * 2,
        (f"{long_text}\nend", "end"),
        (long_text, ""),
        (passage,) * 2,
        *(
            (f"before {n}\n{passage}\nafter {n}", f"before {n}\nafter {n}")
            for n in range(150)
        ),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    texts, expected = zip(*cases)
    actual = collect_sorted(
        dedup_lines(make_documents(spark, texts), rare_holders=rare_holders)
    )
    assert tuple(row.text for row in actual) == expected
    assert [row.n_deleted_lines for row in actual[:7]] == [
        0,
        4,
        5,
        0,
        0,
        10_000,
        10_000,
    ]


@pytest.mark.parametrize("rare_holders", [100, 20])
def test_keeps_short_boilerplate_footer_only_in_first_document(spark, rare_holders):
    bodies = [f"Yes.\n{prose(10, 100 + n)}" for n in range(40)]
    texts = [f"{body}\nAll rights reserved." for body in bodies]
    actual = collect_sorted(
        dedup_lines(make_documents(spark, texts), rare_holders=rare_holders)
    )
    assert [row.text for row in actual] == [texts[0], *bodies[1:]]


def test_keeps_short_phrase_shared_by_two_documents_despite_duplicate_rows(spark):
    rows = [(1, f"{A}\nSee you soon."), (2, f"{B}\nSee you soon.")] * 5
    assert as_multiset(dedup_lines(table(spark, rows))) == as_multiset(
        (*row, 0) for row in rows
    )


def test_removes_block_whose_short_lines_first_appear_in_separate_documents(
    spark, many_tasks
):
    items = ["Homepage", "Products", "Services", "Contacts", "Imprint"]
    single_item_texts = [
        f"{item}\n{prose(10, 100 + n)}" for n, item in enumerate(items)
    ]
    menu = "\n\n".join(items)
    mixed_block = f"Imprint\n{C}\nHomepage"
    texts = [
        *single_item_texts,
        f"{A}\n{menu}",
        f"{menu}\n{B}",
        C,
        mixed_block,
        f"{mixed_block}\n{D}",
    ]
    actual = [
        row.text for row in collect_sorted(dedup_lines(make_documents(spark, texts)))
    ]
    assert actual == [*single_item_texts, f"{A}\n{menu}", B, C, "Imprint\nHomepage", D]


def test_null_ids_duplicate_rows_column_collisions_and_empty_tables(spark):
    schema = (
        "doc_id long, text string, n_deleted_lines string, row string, version string"
    )
    texts = [
        (1, A),
        (1, A),
        (2, f"{A}\n{B}"),
        (2, f"{A}\n{B}"),
        (2, f"{B}\n{A}"),
        (None, A),
    ]
    docs = table(spark, [(*row, "old", "r", "v") for row in texts], schema)
    expected = [(1, A, 0)] * 2 + [(2, B, 1)] * 3 + [(None, A, 0)]
    assert as_multiset(dedup_lines(docs)) == as_multiset(
        (*row, "r", "v") for row in expected
    )
    assert dedup_lines(docs.limit(0)).count() == 0


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    actual = [row.text for row in collect_sorted(deduplicated_lines(spark, sample_dir))]
    assert actual == reference_line_dedup(sample_texts) != list(sample_texts.values())
    input_lines, output_lines = (
        "\n".join(texts).split("\n") for texts in (sample_texts.values(), actual)
    )
    assert set(map(str.strip, input_lines)) <= set(map(str.strip, output_lines))
    distinct_doc_lines = [
        line for text in actual for line in set(map(str.strip, text.split("\n")))
    ]
    long_lines = [line for line in distinct_doc_lines if len(line) >= 30]
    assert len(long_lines) == len(set(long_lines))
