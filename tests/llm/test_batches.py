import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import make_documents
from waybill.llm.arrays import hash_strings, split_words
from waybill.llm.batches import text_of, with_batch_columns


@settings(deadline=None)
@given(st.lists(st.text("ab \n\t\v\u00a0\x1cé")))
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", max_size=20)))
def test_string_hashes_are_consistent_and_do_not_collide(strings):
    hashes = hash_strings(pa.array(strings * 2, pa.string())).tolist()
    assert len(set(zip(strings * 2, hashes))) == len(set(strings)) == len(set(hashes))


def test_batch_size_is_limited_by_bytes(spark):
    df = spark.range(40, numPartitions=1).select(
        F.repeat(F.lit("x"), 500_000).alias("text")
    )
    sizes_df = with_batch_columns(
        df, "size int", lambda batch: [[len(batch)] * len(batch)], "text"
    )
    assert sizes_df.agg(F.max("size")).first()[0] <= 5


def test_added_column_overwrites_existing_column_and_is_computed_once(spark, capsys):
    docs = make_documents(spark, ["a", "bb"]).withColumn("SIZE", F.lit("old"))
    sizes_df = with_batch_columns(
        docs, "size int", lambda b: [list(map(len, b.to_pylist()))], "text"
    )
    filtered_df = sizes_df.filter("size > 1")
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.asDict() for row in filtered_df.collect()] == [
        {"doc_id": 1, "text": "bb", "size": 2}
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # The input is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        malformed_df.select(text_of().cast("binary")).first()[0] == "a\ufffdb".encode()
    )
