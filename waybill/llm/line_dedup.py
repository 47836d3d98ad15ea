"""Line-level deduplication: remove blocks that a document shares with an earlier one.

Documents that share a rare line are aligned by patience diff. Alignment uses only line hashes and
lengths, so the full texts are shuffled just once, to join them with their deletions.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.batches import text_of, with_batch_columns
from waybill.llm.patience import common_blocks, moved_blocks
from waybill.operators.skew import lookup_join
from waybill.session import materialize_as_parquet

# A hash of the text distinguishes rows with duplicate ids.
_DOCUMENT_KEY = ["doc_id", "version"]


def dedup_lines(
    docs: DataFrame, min_block_chars: int = 30, rare_holders: int = 100
) -> DataFrame:
    """Remove duplicate blocks of lines from ``text`` and add ``n_deleted_lines``.

    Lines are split on ``\\n`` and trimmed for comparison; documents are ordered by ``doc_id``. Runs
    of duplicate lines shorter than ``min_block_chars`` may be coincidental and are ignored. Within
    a longer run, a line found in at most ``rare_holders`` documents pairs its document with the
    earliest of them. Every aligned block that meets the minimum length is removed from the later
    document, including moved and repeated blocks. More frequent lines do not indicate overlap
    between two documents, so they skip alignment: a long enough run of them is removed wherever
    they appear in an earlier document. A short line may first appear in a different document than
    its block, so short lines are also matched together with their neighbours. This removes every
    block of ``min_block_chars`` that an earlier document contains in full.

    The length threshold falls as document frequency rises. A line of several whitespace-separated
    words is removed even in isolation once its duplicates, counted once per later document, total
    ``min_block_chars``. An isolated short word may be coincidental at any frequency and is kept.

    The first document containing a line keeps all its occurrences, and if the line alone reaches
    ``min_block_chars``, it is removed from all others. Texts with no deletions are unchanged,
    including nulls, and texts with every line removed become empty. Rows with a null id pass
    through, and rows with the same id are not deduplicated against each other.
    """
    signatures = materialize_as_parquet(
        _line_signatures(docs, min_block_chars), "outlines"
    )
    duplicates = materialize_as_parquet(
        _find_duplicate_lines(signatures), "repeated-lines"
    )
    is_rare = F.col("holders") <= rare_holders
    pairs = (
        _filter_long_runs(duplicates, min_block_chars)
        .filter(is_rare)
        .select(*_DOCUMENT_KEY, "first")
    )
    aligned = _aligned_lines(pairs.distinct(), signatures, min_block_chars)
    boilerplate = _filter_long_runs(
        duplicates.filter(~is_rare), min_block_chars
    ).select(*aligned.columns)
    phrases = duplicates.filter(
        F.col("is_phrase") & (F.col("size") * (F.col("holders") - 1) >= min_block_chars)
    )
    deletions = (
        aligned.union(boilerplate)
        .union(phrases.select(*aligned.columns))
        .union(_lines_in_repeated_spans(signatures, min_block_chars))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("deleted"))
    )

    lines = _split_lines(text_of("row.text"))
    deleted = F.col("deleted")
    line_nos = F.sequence(F.lit(0), F.size("lines") - 1)
    retained_lines = F.transform(
        F.array_except(line_nos, deleted), lambda line_no: F.get("lines", line_no)
    )
    text = F.when(deleted.isNull(), F.col("row.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    deleted_count = F.coalesce(F.array_size(deleted), F.lit(0))
    row = (
        F.col("row").withField("text", text).withField("n_deleted_lines", deleted_count)
    )
    return (
        docs.select(
            "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
        )
        .join(deletions, _DOCUMENT_KEY, "left")
        .withColumn("lines", F.when(deleted.isNotNull(), lines))
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_signatures(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute each document's line ``hashes`` and ``sizes``, and flag short ``phrases``."""

    def is_phrase(line: Column) -> Column:
        return (F.length(line) < min_chars) & line.rlike(r"(?U)\S\s+\S")

    trimmed = F.transform(
        _split_lines(text_of()), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), trimmed.alias("lines"))
        .select(
            *_DOCUMENT_KEY,
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", F.length).alias("sizes"),
            F.transform("lines", is_phrase).alias("phrases"),
        )
    )


def _find_duplicate_lines(signatures: DataFrame) -> DataFrame:
    """Return the non-blank lines that also appear in an earlier document.

    ``first`` is the earliest document with the line, and ``holders`` is its document frequency.
    ``place`` indexes only non-blank lines, so that blank lines do not break a run.
    """
    line_nos = F.sequence(F.lit(0), F.size("hashes") - 1)
    lines = F.arrays_zip(
        F.col("hashes").alias("hash"),
        F.col("sizes").alias("size"),
        F.col("phrases").alias("is_phrase"),
        line_nos.alias("line_no"),
    )
    non_blank = F.filter(lines, lambda line: line["size"] > 0)
    exploded = signatures.select(
        *_DOCUMENT_KEY, F.posexplode(non_blank).alias("place", "line")
    )
    shared_lines = (
        signatures.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .agg(
            F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("holders")
        )
        .filter("holders > 1")
    )
    exploded = exploded.select(*_DOCUMENT_KEY, "place", "line.*")
    return (
        lookup_join(exploded, shared_lines, "hash")
        .filter("doc_id > first")
        .drop("hash")
    )


def _filter_long_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Keep runs of consecutive lines that total at least ``min_chars`` characters."""
    rank = F.dense_rank().over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("place"))
    return (
        lines.distinct()
        .withColumn("run", F.col("place") - rank)
        .withColumn(
            "run_chars", F.sum("size").over(Window.partitionBy(*_DOCUMENT_KEY, "run"))
        )
        .filter(F.col("run_chars") >= min_chars)
    )


def _lines_in_repeated_spans(signatures: DataFrame, min_chars: int) -> DataFrame:
    """Return each ``line_no`` in spans around short lines that duplicate an earlier document."""

    def find_spans(sizes: pa.Array) -> list:
        return [
            [
                _candidate_spans(row.tolist(), min_chars)
                for row in sizes.to_numpy(zero_copy_only=False)
            ]
        ]

    def hash_span(span: Column) -> Column:
        hashes = F.slice("hashes", span["start"] + 1, span["stop"] - span["start"])
        return F.struct(F.xxhash64(hashes).alias("hash"), span.alias("span"))

    with_short_lines = signatures.filter(
        F.exists("sizes", lambda size: size.between(1, min_chars - 1))
    )
    with_spans = with_batch_columns(
        with_short_lines, "spans array<struct<start:int,stop:int>>", find_spans, "sizes"
    )
    spans = materialize_as_parquet(
        with_spans.select(*_DOCUMENT_KEY, F.inline(F.transform("spans", hash_span))),
        "line-spans",
    )
    shared_spans = (
        spans.groupBy("hash")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("last > first")
    )
    line_nos = F.sequence("span.start", F.col("span.stop") - 1)
    duplicate_spans = lookup_join(spans, shared_spans, "hash").filter("doc_id > first")
    return duplicate_spans.select(*_DOCUMENT_KEY, F.explode(line_nos).alias("line_no"))


def _candidate_spans(sizes: list[int], min_chars: int) -> list[tuple[int, int]]:
    """Return the shortest spans of at least ``min_chars`` that start or end at each short line.

    In any block of that length, every short line is covered by a span contained in the block.
    """
    offsets, spans = [0, *accumulate(sizes)], set()
    for line_no, size in enumerate(sizes):
        if 0 < size < min_chars:
            spans.add((line_no, bisect_left(offsets, offsets[line_no] + min_chars)))
            spans.add(
                (
                    bisect_right(offsets, offsets[line_no + 1] - min_chars) - 1,
                    line_no + 1,
                )
            )
    return [(start, stop) for start, stop in spans if start >= 0 and stop <= len(sizes)]


def _aligned_lines(
    pairs: DataFrame, signatures: DataFrame, min_chars: int
) -> DataFrame:
    """Diff each pair and return every ``line_no`` in matching blocks of at least ``min_chars``."""

    def find_matching_lines(
        later_hashes: list[int], sizes: list[int], earlier_hashes: list[int]
    ) -> list[int]:
        blocks = common_blocks(later_hashes, earlier_hashes)
        blocks += moved_blocks(later_hashes, earlier_hashes, blocks)
        long_blocks = (
            block
            for block in blocks
            if sum(sizes[block.start : block.stop]) >= min_chars
        )
        return [line_no for block in long_blocks for line_no in block]

    def diff_batch(*columns: pa.Array) -> list:
        rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        return [
            [find_matching_lines(*(values.tolist() for values in row)) for row in rows]
        ]

    earlier_docs = signatures.select(
        F.col("doc_id").alias("first"), F.col("hashes").alias("earlier")
    )
    paired_signatures = pairs.join(earlier_docs.distinct(), "first").join(
        signatures.distinct(), _DOCUMENT_KEY
    )
    diffs = with_batch_columns(
        paired_signatures,
        "line_nos array<int>",
        diff_batch,
        "hashes",
        "sizes",
        "earlier",
    )
    return diffs.select(*_DOCUMENT_KEY, F.explode("line_nos").alias("line_no"))
