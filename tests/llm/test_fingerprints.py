import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, prose, table
from waybill.llm.fingerprints import (
    Winnowing,
    find_first_occurrences,
    jaccard_similarity,
    with_fingerprints,
)

SMALL_WINNOWING = Winnowing(gram_chars=3, window=5)


def reference_fingerprint(
    text: str, winnowing: Winnowing
) -> tuple[list[int], list[int]]:
    ngram_size = winnowing.gram_chars
    window_size = winnowing.window
    starts = range(max(len(text) - ngram_size + 1, bool(text)))
    hashes = [int(winnowing.gram_hashes(text[i : i + ngram_size])[0]) for i in starts]
    windows = (
        starts[i : i + window_size]
        for i in range(max(len(starts) - window_size + 1, bool(text)))
    )
    min_positions = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    return [hashes[i] for i in min_positions], min_positions


@settings(deadline=None)
@given(st.text("ab😀", max_size=60))
def test_selects_rightmost_minimum_in_each_window(text):
    assert tuple(map(list, SMALL_WINNOWING.fingerprint(text))) == reference_fingerprint(
        text, SMALL_WINNOWING
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=7, max_size=7),
    st.lists(st.text("abc"), min_size=4, max_size=4),
)
def test_always_detects_match_at_guarantee_threshold(match, contexts):
    def get_match_fingerprints(prefix: str, suffix: str) -> set[tuple[int, int]]:
        fingerprints = zip(*SMALL_WINNOWING.fingerprint(prefix + match + suffix))
        return {
            (value, pos - len(prefix))
            for value, pos in fingerprints
            if 0 <= pos - len(prefix) <= 4
        }

    assert get_match_fingerprints(*contexts[:2]) & get_match_fingerprints(*contexts[2:])


def test_edge_case_and_long_texts_match_reference(spark):
    for row in with_fingerprints(
        make_documents(spark, [*EDGE_CASE_TEXTS, prose(12_000, 1)])
    ).collect():
        assert row.fingerprint == reference_fingerprint(row.text or "", Winnowing())


def test_jaccard_similarity(spark):
    a, b, c = (prose(300, seed) for seed in range(3))
    pairs = [(a, a), (None, ""), (a, None), (a, b), (a + b, a + c)]
    fingerprints_df = with_fingerprints(
        table(spark, pairs, "x string, y string"), x="x", y="y"
    )
    actual = [
        value
        for (value,) in fingerprints_df.select(
            jaccard_similarity(F.col("x"), F.col("y"))
        ).collect()
    ]
    assert actual == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05)]


def test_positions_locate_a_copied_passage(spark):
    passage = prose(40, 1)
    texts = [
        prose(90, 2) + passage,
        prose(90, 3),
        prose(10, 4) + passage + prose(10, 5),
    ]
    occurrences = find_first_occurrences(
        with_fingerprints(make_documents(spark, texts))
    ).collect()
    offset = texts[0].index(passage) - texts[2].index(passage)
    matches = {
        (row.doc_id, row.source_id, row.source_position - row.position)
        for row in occurrences
    }
    assert matches == {(2, 0, offset)}


def test_duplicate_rows_column_collisions_and_empty_tables(spark):
    docs = table(
        spark,
        [(None, "abc", "old")] * 2,
        "doc_id long, text string, fingerprint string",
    )
    assert [row.fingerprint.positions for row in with_fingerprints(docs).collect()] == [
        [0],
        [0],
    ]
    assert with_fingerprints(docs.limit(0)).count() == 0
