import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql_definition
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)
from waybill.llm.quality import QualityRules, evaluate_quality
from waybill.llm.queries import document_quality
from waybill.llm.suffix_arrays import suffix_array


def repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_reference(symbols):
    order, lcp = suffix_array(np.array(symbols, int))
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in order] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_repetition_metrics_match_ngram_counts(spark):
    texts = [
        " ".join(random.Random(n).choices(["a", "bb", "ééé"], k=n % 60))
        for n in range(200)
    ]
    for row in evaluate_quality(
        make_documents(spark, texts), QualityRules(min_repeat_words=4)
    ).collect():
        words = row.text.split()
        covered_positions = repeated_ngram_positions(words, 4)
        assert [i for span in row.repeat_spans for i in range(*span)] == sorted(
            covered_positions
        )
        assert row.covered_chars == sum(len(words[i]) for i in covered_positions)
        assert row.n_repeat_words == len(repeated_ngram_positions(words, 3))
        assert row.longest_repeat == sum(
            bool(repeated_ngram_positions(words, size)) for size in range(1, 60)
        )


def test_each_threshold_rejects_independently(spark):
    cases = [
        (prose(50, 1), False, True),
        (prose(49, 1), True, False),
        (None, True, False),
        ("la " * 300_000, True, False),
        (" ".join([prose(22, 2), prose(56, 3), prose(22, 2)]), False, False),
        (" ".join([prose(15, 2), prose(70, 3), prose(15, 2)]), False, True),
        (" ".join([prose(101, 2), prose(200_000, 3), prose(101, 2)]), False, False),
        (" ".join([prose(100, 2), prose(200_000, 3), prose(100, 2)]), False, True),
    ]
    actual = collect_sorted(
        evaluate_quality(make_documents(spark, [case[0] for case in cases])).drop(
            "text"
        )
    )
    assert [(row.base_failed, row.kept) for row in actual] == [
        case[1:] for case in cases
    ]


def test_duplicate_rows_column_collisions_and_empty_tables(spark):
    docs = table(
        spark,
        [(None, prose(60, 1), "old")] * 2,
        "doc_id long, text string, kept string",
    )
    assert (
        evaluate_quality(docs).select("n_repeat_words", "kept").collect()
        == [(0, True)] * 2
    )
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_base_metrics_match_sql_definition(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a\na\n \n \na \na\r\n\n\nb\na"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (sample_dir, str(tmp_path)):
        base_metrics_df = document_quality(spark, folder).drop(
            "kept", "covered_fraction", "longest_repeat"
        )
        assert_matches_sql_definition(base_metrics_df, "base_quality_measures", folder)


def test_keeps_clean_sample_documents(spark, sample_dir, sample_labels):
    clean_ids = {
        doc_id for doc_id, label in sample_labels.items() if label["quality"] == 1
    }
    base_passed_rows = (
        document_quality(spark, sample_dir).filter("NOT base_failed").collect()
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if row.doc_id in clean_ids])
        >= 0.99
    )
