"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. All stages except the last preserve the input schema. Nulls,
duplicate rows and empty tables are handled as documented by the operators in ``waybill.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.data_folder import DataFolder
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.near_duplicates import drop_near_duplicates
from waybill.llm.packing import assemble_sequences
from waybill.llm.quality import evaluate_quality
from waybill.llm.queries import sequence_layout
from waybill.llm.toxicity import score_toxicity, train_toxicity_model
from waybill.session import configure, create_session, materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Without labels, drop nothing."""
    tables = DataFolder(spark, sf_dir)
    model = train_toxicity_model(tables.table("documents"), tables.table("labels"))
    return (
        score_toxicity(_wrap_as_struct(spark, docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including empty and null texts."""
    return (
        evaluate_quality(_wrap_as_struct(spark, docs))
        .filter("kept")
        .select("document.*")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents and update ``n_chars``.

    A document is dropped if deduplication removes all of its words.
    """
    is_changed = F.col("n_deleted_lines") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    deduped_df = dedup_lines(_wrap_as_struct(spark, docs)).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words are all kept."""
    configure(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Empty or null text becomes one EOS token. Use ``assemble_sequences`` for one row per sequence.
    """
    configure(spark)
    return sequence_layout(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = DataFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_as_struct(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid collisions with operator output columns."""
    configure(spark)
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(create_session("corpus"), options.data)).write.parquet(
        options.output
    )
