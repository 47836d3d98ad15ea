import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted,
    prose,
    table,
)
from waybill.llm.language import identify_language, train_language_models
from waybill.llm.pruning import keep_most_frequent
from waybill.llm.queries import document_languages

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, prose(60, seed, lang)) for lang in SYLLABLES for seed in range(3)
] + [
    ("aa", "k"),
    ("aa", None),
    (None, "never learned"),
    ("silent", ""),
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM method C code length in bits, byte by byte with explicit exclusion sets."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for context_len in range(min(i, order) + 1):
                counts_by_context[data[i - context_len : i]][byte] += 1
    bits, data = 0.0, text.encode()
    for i, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(i, order), -1, -1):
            if not (counts := counts_by_context.get(data[i - context_len : i])):
                continue
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    models = train_language_models(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), order)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(30, 9, lang) for lang in SYLLABLES
    ]
    assert list(models.trees) == list(SYLLABLES)
    for lang, bits in zip(models.trees, models.code_lengths(pa.array(texts))):
        training_texts = [text or "" for label, text in TRAINING_ROWS if label == lang]
        assert bits.tolist() == pytest.approx(
            [reference_ppm_bits(training_texts, text, order) for text in texts]
        )


@pytest.mark.parametrize("max_grams", [2_000_000, 300])
def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, max_grams):
    models = train_language_models(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=max_grams
    )
    mixed_language_text = prose(5_000, 1, "aa") + " " + prose(200_000, 2, "bb")
    texts = [None, "", "12 + 3 = 15 😀", prose(8, 7, "cc"), mixed_language_text]
    predictions = collect_sorted(
        identify_language(make_documents(spark, texts), models)
    )
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "cc", "bb"]
    assert [row.score for row in predictions] == pytest.approx([0, 0, 0, 1, 1])


@pytest.mark.parametrize("order, max_grams", [(4, 900), (6, 1)])
def test_trees_too_large_to_broadcast_retain_all_ngrams(spark, order, max_grams):
    models = train_language_models(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), order, max_grams
    )
    texts = [
        "k",
        "k",
        "ka str ол",
        "汉字 x",
        *(prose(30, 9, lang) for lang in SYLLABLES),
    ]
    docs = make_documents(spark, texts).selectExpr("*", "'old' AS score")
    training_texts = {
        lang: [t or "" for label, t in TRAINING_ROWS if label == lang]
        for lang in SYLLABLES
    }
    for row, text in zip(
        collect_sorted(identify_language(docs, models)), texts, strict=True
    ):
        bits = {
            lang: reference_ppm_bits(training_texts[lang], text, order)
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert bits[row.lang_pred] == min_bits
        assert row.bits_per_byte == pytest.approx(min_bits / len(text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - b) for b in bits.values())
        )


def test_breaks_ties_alphabetically_and_overwrites_colliding_columns(spark):
    models = train_language_models(
        table(spark, [("y", "same"), ("x", "same")], LABELLED_SCHEMA)
    )
    docs = table(
        spark, [("same", "y", "old")] * 2, "text string, lang string, score string"
    )
    predictions = (
        identify_language(docs, models).select("lang", "lang_pred", "score").collect()
    )
    assert predictions == [("y", "x", 0.5)] * 2


def test_empty_tables(spark):
    models = train_language_models(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(make_documents(spark, ["word"]), models).first().lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), models).count() == 0


def test_pruning_keeps_most_frequent_rows_per_label(spark):
    rows = [
        (label, scale * 2**n)
        for label, scale in [("a", 1), ("b", 1000)]
        for n in range(6)
    ]
    pruned_df = keep_most_frequent(
        table(spark, rows, "label string, count long"), "label", 4
    )
    assert sorted(pruned_df.collect()) == [
        ("a", 16),
        ("a", 32),
        ("b", 16000),
        ("b", 32000),
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    pairs = zip(
        collect_sorted(document_languages(spark, sample_dir)),
        sample_documents,
        strict=True,
    )
    is_correct = [
        row.lang_pred == document["lang"] for row, document in pairs if row.held_out
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
