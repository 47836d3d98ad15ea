import hashlib
import json
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)
from waybill.llm import queries, sentence_pieces
from waybill.llm.byte_pairs import encode_byte_pairs
from waybill.llm.chunks import unpack_token_ids, packed_ids, resolve_tokenizer_path
from waybill.llm.sentence_pieces import decode_pieces, encode_pieces

FRAGMENTS = [*"    \n\r\t\u00a0\u2003▁.,'!1éß汉", "the", "s", "ing", "<|endoftext|>"]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)) for seed in range(1500)
]
TEXTS = [*EDGE_CASE_TEXTS, *FUZZ_TEXTS, prose(50_000, 1)]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(
        model_file=str(model_file), add_bos=True, add_eos=True
    )


@pytest.mark.parametrize(
    ("by_word", "max_chunks"), [(True, 10**6), (True, 10), (False, 10**6)]
)
def test_sentencepiece_encoding_and_decoding_match_reference(
    spark, many_tasks, monkeypatch, model_file, library, by_word, max_chunks
):
    assert sentence_pieces.splits_at_markers(library)
    monkeypatch.setattr(sentence_pieces, "splits_at_markers", lambda _: by_word)
    encoded = encode_pieces(make_documents(spark, TEXTS), model_file, max_chunks)
    for row, text in zip(
        collect_sorted(decode_pieces(encoded, model_file)), TEXTS, strict=True
    ):
        ids = library.encode(text or "")
        assert (row.ids, row.n_tokens) == (packed_ids(ids), len(ids)), repr(text)
        assert row.decoded == library.decode(ids)


@pytest.mark.parametrize("normalizer", [None, {"type": "Prepend", "prepend": "x"}])
def test_bpe_encoding_matches_reference(spark, tmp_path, normalizer):
    tokenizer_config = json.loads(
        resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER).read_bytes()
    )
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config | {"normalizer": normalizer}))
    reference_tokenizer = Tokenizer.from_file(str(path))
    rows = collect_sorted(
        encode_byte_pairs(make_documents(spark, TEXTS), path, end_id=2)
    )
    for row, text in zip(rows, TEXTS, strict=True):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.ids == packed_ids([*ids, 2]), repr(text)


def test_handles_duplicate_rows_column_collisions_and_empty_input(
    spark, model_file, library
):
    schema = "doc_id long, text string, ids string, n_tokens string, decoded int"
    docs = table(spark, [(None, "a b", "old", "old", 7)] * 2, schema)
    decoded = decode_pieces(encode_pieces(docs, model_file), model_file)
    expected = (library.encode("a b"), 4, "a b")
    assert (
        decoded.select(unpack_token_ids("ids"), "n_tokens", "decoded").collect()
        == [expected] * 2
    )
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_file), model_file).count() == 0
    )
    assert (
        decode_pieces(table(spark, [[None]], "ids binary"), model_file).first().decoded
        == ""
    )


def test_sample_digests_match_reference(spark, sample_dir, sample_texts, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        contents = packed_ids(ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    actual = collect_sorted(queries.sentence_piece_digests(spark, sample_dir))
    assert actual == [
        build_expected_row(*document) for document in sample_texts.items()
    ]
