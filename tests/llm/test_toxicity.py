"""Tests for toxicity scoring, using nonsense words in place of real toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
    words,
)
from waybill.llm.queries import document_toxicity
from waybill.llm.toxicity import score_toxicity, train_toxicity_model
from waybill.llm.toxicity_features import Lexicon, extract_features, normalized_words

TOXIC_WORDS = ["grobnik", "snatterpox", "blisterwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(count: int, seed: int, insults: list[str] = TOXIC_WORDS) -> str:
    rng = random.Random(seed)
    tokens = words(count, seed)
    for index in rng.sample(range(count), 2 + count // 40):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 4 == 0 else prose)(20 + n % 70, n) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents(spark, texts), table(spark, labels, LABEL_SCHEMA), tree_count=5
    )


def test_normalizes_obfuscated_words():
    actual = normalized_words(pa.array(["«Gr0bn1k!!» g.r.o.b.n.i.k you're Ça --", ""]))
    assert actual.to_pylist() == [["grobnik", "grobnik", "youre", "ça", ""], []]


def test_extracts_expected_feature_values():
    lexicon = Lexicon(pa.array(["grobnik", "meh"]), np.array([[30.0, 4.0], [0.0, 0.0]]))
    texts = ["YOU gr0bnik!! a b c d e f meh, I", "you", "grobnik", "grobnik", ""]
    first, _, isolated, unlisted, empty = extract_features(
        pa.array(texts), lexicon, np.array([0, 0, 0, 1, 0])
    )
    assert first[:5].tolist() == [2, 1, 1, 1, 30]
    assert (first[5:] * (10 + 20)).tolist() == pytest.approx(
        [2, 1, 1, 1, 28, 1, 1, 1, 3, 2, 1, 1]
    )
    assert isolated[0] == 1 and isolated[11] == 0
    assert not unlisted.any() and not empty.any()


def test_classifies_unseen_texts_without_truncation(spark, model):
    toxic = [insulting(50, n) for n in range(1000, 1020)]
    toxic += [
        insulting(50, 1, ["GR0BN1K!"]),
        prose(20_000, 2) + " " + insulting(200_000, 3),
    ]
    clean = [*(prose(50, n) for n in range(1000, 1020)), *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        score_toxicity(make_documents(spark, toxic + clean), model).drop("text")
    )
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert model.calibration is not None and all(0 <= row.score <= 1 for row in rows)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    schema = (
        "text string, score string, features string, probability string, row string"
    )
    docs = table(spark, [(insulting(50, 1), *"abcd")] * 2, schema)
    assert (
        score_toxicity(docs, model).drop("text").collect()
        == [("b", "c", "d", 1.0, 1)] * 2
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, None)], 1)]
)
def test_single_class_labels_produce_constant_score(spark, labels, score):
    docs = make_documents(spark, ["a", None])
    model = train_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [score] * 2


def test_skips_calibration_with_only_two_labels(spark):
    docs = make_documents(spark, ["calm words", "LOUD WORDS!!"])
    model = train_toxicity_model(
        docs, table(spark, [(0, 0), (1, 1)], LABEL_SCHEMA), tree_count=2
    )
    assert model.calibration is None
    assert [row.predicted for row in collect_sorted(score_toxicity(docs, model))] == [
        0,
        1,
    ]


def test_recall_and_false_positive_rate_on_held_out_sample(
    spark, sample_dir, sample_labels
):
    held_out = document_toxicity(spark, sample_dir).filter("held_out").collect()
    labelled = [row for row in held_out if row.doc_id in sample_labels]
    is_toxic = np.array([sample_labels[row.doc_id]["toxic"] == 1 for row in labelled])
    predicted = np.array([row.predicted for row in labelled])
    assert predicted[is_toxic].mean() >= 0.7 and predicted[~is_toxic].mean() <= 0.02
