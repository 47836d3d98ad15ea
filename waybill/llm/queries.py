"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url, html). Vocabulary files are read from the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.data_folder import DataFolder
from waybill.llm import language, packing, sentence_pieces, toxicity, warc
from waybill.llm.byte_pairs import encode_byte_pairs
from waybill.llm.chunks import resolve_tokenizer_path
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.near_duplicates import find_near_duplicate_groups
from waybill.llm.quality import evaluate_quality
from waybill.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from waybill.session import scratch_folder, materialize_as_parquet

SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the corpus."""
    docs = (
        DataFolder(spark, sf_dir)
        .table("documents")
        .withColumn("held_out", _in_fold(2, of=4))
    )
    models = language.train_language_models(docs.filter("NOT held_out"))
    texts = docs.select("doc_id", "held_out", "text")
    return language.identify_language(texts, models).drop("text")


def sentence_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model_file = resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    encoded = sentence_pieces.encode_pieces(_read_documents(spark, sf_dir), model_file)
    return sentence_pieces.decode_pieces(encoded, model_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(_read_documents(spark, sf_dir))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = _in_fold(1, of=3)
    labels = DataFolder(spark, sf_dir).table("labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(
        docs.withColumn("held_out", is_held_out), model
    ).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(_read_documents(spark, sf_dir))


def sequence_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Tokenize, split and pack documents into training sequences.

    Each piece has a CRC32 checksum of its token ids. Set ``with_ids`` to include the ids too.
    """
    tokenizer_file = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    encoded = encode_byte_pairs(
        docs.select("doc_id", "text"), tokenizer_file, END_OF_DOCUMENT_ID
    )
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )
    return packing.pack_pieces(
        pieces if with_ids else pieces.drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule matches."""
    pages = DataFolder(spark, sf_dir).table("pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    pages = DataFolder(spark, sf_dir).table("pages")
    warc_dir = scratch_folder(spark, "archives")
    warc.write_archives(pages, warc_dir)
    records = warc.read_archives(spark, warc_dir).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        materialize_as_parquet(records, "records"), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in earlier documents."""
    return dedup_lines(_read_documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = evaluate_quality(_read_documents(spark, sf_dir))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality_df.select(
        "doc_id", *base_cols, "kept", "covered_fraction", "longest_repeat"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return DataFolder(spark, sf_dir).table("documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
