"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

The feature lexicons are learned from the labels, so they work for any language. Training features
are computed out-of-fold to prevent target leakage; otherwise the trees would overfit to the
lexicon and generalize poorly to new text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import text_of, with_batch_columns
from waybill.llm.toxicity_features import (
    EVIDENCE_THRESHOLDS,
    Lexicon,
    extract_features,
    normalized_words,
)
from waybill.session import materialize_as_parquet, task_count

NUM_FOLDS = 5

_CALIBRATION_FOLD = 0
_MIN_TOXIC_SHARE = 0.75
_TEXTS_PER_TASK = 2_000
_FEATURE_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If ``trees`` is None, every text is scored as ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_lexicon_words: int = 20_000,
    tree_count: int = 20,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Train on the full text of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``max_training_rows`` labelled ids are sampled by hash. Null labels are ignored.
    Examples are deduplicated by id and by text, and are toxic if any of their labels is. The trees
    are fitted on four folds and calibrated on the fifth. If either split is missing a class, they
    are fitted on all folds and left uncalibrated. With only one class the model always predicts
    that class, and with no labels it predicts 0.
    """
    examples = materialize_as_parquet(
        _build_training_examples(docs, labels, max_training_rows), "labelled"
    )
    class_counts = np.zeros((NUM_FOLDS, 2), int)
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    total = int(class_counts.sum())
    base_rate = int(class_counts[:, 1].sum()) / max(total, 1)
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    spark = docs.sparkSession
    examples = examples.repartition(
        min(math.ceil(total / _TEXTS_PER_TASK), task_count(spark))
    )
    lexicon = _learn_lexicon(examples, class_counts, max_lexicon_words)
    features_df = _with_features(examples, lexicon, F.col("fold")).drop("text")
    num_partitions = math.ceil(total / _FEATURE_ROWS_PER_TASK)
    features_df = (
        materialize_as_parquet(features_df, "features")
        .coalesce(num_partitions)
        .sortWithinPartitions("text_key")
    )

    gbt = GBTClassifier(
        maxIter=tree_count, maxDepth=tree_depth, maxBins=128, stepSize=0.2, seed=1
    )
    held_out_counts = class_counts[_CALIBRATION_FOLD]
    if 0 in held_out_counts or 0 in class_counts.sum(axis=0) - held_out_counts:
        return ToxicityModel(base_rate, lexicon, gbt.fit(features_df))
    is_held_out = F.col("fold") == _CALIBRATION_FOLD
    trees = gbt.fit(features_df.filter(~is_held_out))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibration = isotonic.fit(trees.transform(features_df.filter(is_held_out)))
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Only the text column is used. Empty and null texts are scored normally, with all-zero features.
    """
    docs = docs.drop("score", "predicted")
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.base_rate))
    else:
        texts = docs.select(F.struct("*").alias("row"), "text")
        predictions = model.trees.transform(
            _with_features(texts, model.lexicon, F.lit(NUM_FOLDS))
        )
        if model.calibration is None:
            calibrated = predictions.withColumn(
                "score", vector_to_array("probability")[1]
            )
        else:
            calibrated = model.calibration.transform(predictions)
        scored = calibrated.select("row.*", "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled documents, deduplicate them by text and assign each to a ``fold``."""
    sampled_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(text_of().alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("text_key", F.xxhash64("text"))
        .withColumn("fold", F.pmod("text_key", F.lit(NUM_FOLDS)))
    )


def _learn_lexicon(
    examples: DataFrame, class_counts: np.ndarray, limit: int
) -> Lexicon:
    """Build a lexicon of words that occur mostly in toxic texts.

    It has one out-of-fold version per fold, followed by one fitted on all folds. A word's evidence
    is the log-likelihood ratio of the toxic rate among texts containing it against the base rate.
    """
    tokenized = with_batch_columns(
        examples, "words array<string>", lambda texts: [normalized_words(texts)], "text"
    )
    fold, label = F.col("fold"), F.col("label")
    doc_freq_exprs = (
        F.count_if((fold != version) & (label == value)).alias(f"{name}_{version}")
        for version in range(NUM_FOLDS + 1)
        for value, name in enumerate(("clean", "toxic"))
    )
    counts = (
        tokenized.select(
            "fold", "label", F.explode(F.array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(*doc_freq_exprs)
    )
    clean_rate, toxic_rate = (class_counts.sum(axis=0) / class_counts.sum()).tolist()

    def compute_evidence(version: int) -> Column:
        clean = F.col(f"clean_{version}")
        toxic = F.col(f"toxic_{version}")
        share = F.try_divide(toxic, toxic + clean)
        llr = toxic * F.log(share / toxic_rate)
        llr += F.when(clean > 0, clean * F.log((1 - share) / clean_rate)).otherwise(0)
        is_toxic = (share >= max(_MIN_TOXIC_SHARE, toxic_rate)) & (
            llr >= EVIDENCE_THRESHOLDS[0]
        )
        return F.when(is_toxic, llr).otherwise(0.0)

    top_words = (
        counts.select(
            "word",
            F.array(*map(compute_evidence, range(NUM_FOLDS + 1))).alias("evidence"),
        )
        .filter((F.array_max("evidence") > 0) & (F.col("word") != ""))
        .orderBy(F.array_max("evidence").desc(), "word")
        .take(limit)
    )
    words = pa.array([row.word for row in top_words], pa.string())
    return Lexicon(
        words, np.reshape([row.evidence for row in top_words], (-1, NUM_FOLDS + 1)).T
    )


def _with_features(texts: DataFrame, lexicon: Lexicon, version: Column) -> DataFrame:
    def featurize(batch: pa.Array, versions: pa.Array) -> list:
        return [list(extract_features(batch, lexicon, versions.to_numpy()))]

    features_df = with_batch_columns(
        texts, "features array<double>", featurize, text_of(), version
    )
    return features_df.withColumn("features", array_to_vector("features"))
