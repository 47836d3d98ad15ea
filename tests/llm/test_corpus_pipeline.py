import pytest

import corpus_pipeline
from tests.llm.made_up import collect_sorted, prose, table
from tests.llm.test_packing import assert_no_gaps
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting
from waybill.session import materialize_as_parquet

DOCUMENT_SCHEMA = (
    "doc_id long, text string, n_chars long, score string, kept string, document string"
)


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("labelled")
    texts = [
        (n, (insulting if n % 4 == 0 else prose)(60 + n % 70, 100 + n))
        for n in range(200)
    ]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, labelled_dir):
    clean_text = prose(120, 1)
    unique_text = prose(72, 2)
    long_text = prose(30_000, 3)
    texts = [
        clean_text,
        insulting(80, 4),
        "la " * 100,
        clean_text,
        f"{unique_text}\n{prose(60, 1)}",
        prose(120, 1, line_words=7),
        long_text,
        None,
        "",
    ]
    rows = [(n, text, len(text or ""), "s", "k", "d") for n, text in enumerate(texts)]
    docs, ids_by_stage = table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_df = (
            materialize_as_parquet(stage(spark, docs, labelled_dir), name),
            docs,
        )
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted(docs)])
    assert ids_by_stage == [
        [0, 0, 2, 3, 4, 5, 6, 7, 8],
        [0, 0, 3, 4, 5, 6],
        [0, 0, 4, 5, 6],
        [0, 4, 6],
    ]
    assert collect_sorted(docs) == [
        rows[0],
        (4, unique_text, len(unique_text), "s", "k", "d"),
        rows[6],
    ]
    pieces = corpus_pipeline.pack_sequences(spark, docs, labelled_dir).collect()
    assert assert_no_gaps(pieces, 1024) and {piece.doc_id for piece in pieces} == {
        0,
        4,
        6,
    }


def test_empty_tables(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_drops_most_toxic_and_keeps_most_clean_sample_documents(
    spark, sample_dir, sample_labels
):
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    assert_no_gaps(pieces, 1024)
    packed_ids = {piece.doc_id for piece in pieces}
    toxic_ids = {doc_id for doc_id, label in sample_labels.items() if label["toxic"]}
    clean_ids = {
        doc_id for doc_id, label in sample_labels.items() if label["quality"]
    } - toxic_ids
    assert len(packed_ids & toxic_ids) <= 0.25 * len(toxic_ids) and len(
        packed_ids & clean_ids
    ) >= 0.75 * len(clean_ids)
