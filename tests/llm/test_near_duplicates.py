import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import as_multiset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
    words,
)
from waybill.llm.minhash import CirculantMinHash, shingle_sets
from waybill.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from waybill.llm.queries import near_duplicate_documents


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def reference_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    """Group near duplicates by comparing every pair of documents that share a shingle."""
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for doc_id, doc_shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            i for shingle in doc_shingles for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (i, len(shingles_by_doc[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(shingles_by_doc)
    ]


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> str:
    rng, edited = random.Random(seed), list(original)
    for _ in range(n_edits):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = rng.choice([[], ["the"], [f"new{seed}"]])
    return " ".join(edited)


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(bands=4, band_rows=3, universe_bits=12)
    initial_perm, circulant_perm = minhash.permutations
    (hashes,) = shingle_sets(pa.array([prose(700, 1)]), 5)
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[hashes >> 52]].min()
        for shift in range(12)
    ]
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(4096))
    assert minhash.signature(hashes).tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    minhash, errors = CirculantMinHash(), []
    for seed in range(30):
        a, b = (
            apply_random_edits(words(200, seed), n_edits, seed) for n_edits in (0, seed)
        )
        signatures = [
            minhash.signature(hashes) for hashes in shingle_sets(pa.array([a, b]), 5)
        ]
        similarity = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        errors.append(np.mean(signatures[0] == signatures[1]) - similarity)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.04


@pytest.mark.parametrize("crowded_size", [2, 16, 10_000])
def test_groups_match_all_pairs_reference(spark, many_tasks, crowded_size):
    base_words = words(90, 1)
    long_doc_words = words(60_000, 2)
    chain_words = words(400, 3)
    texts = [
        *(apply_random_edits(base_words, 1 + seed % 5, seed) for seed in range(300)),
        *(
            " ".join(words(60, 4) + words(3 + seed % 20, seed))
            for seed in range(100, 200)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *[prose(40, 5)] * 50,
        prose(40, 5).upper(),
        *(" ".join(words(104, 6)[:size]) for size in (104, 79)),
        *(" ".join(words(104, 7)[:size]) for size in (104, 78)),
        *(apply_random_edits(long_doc_words, n_edits, 8) for n_edits in (0, 500)),
        " ".join(long_doc_words[:30_000] + words(30_000, 9)),
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
    ]
    random.Random(1).shuffle(texts)
    actual = collect_sorted(
        find_near_duplicate_groups(
            make_documents(spark, texts), crowded_size=crowded_size
        )
    )
    assert actual == reference_duplicate_groups(dict(enumerate(texts)))


def test_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", "x"),
        (None, "a b", "x"),
        (3, None, "x"),
    ]
    docs = table(spark, rows, "doc_id long, text string, kept string")
    assert as_multiset(drop_near_duplicates(docs)) == as_multiset([rows[0], *rows[3:]])


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    assert collect_sorted(
        near_duplicate_documents(spark, sample_dir)
    ) == reference_duplicate_groups(sample_texts)
