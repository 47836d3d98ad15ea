"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A text
is assigned to the language whose tree compresses it best.

A *gram* is a byte and its context, packed into one integer. Each byte takes nine bits and is stored
as its value plus one, with the most recent byte in the lowest bits, so the empty context is 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import lengths_to_offsets, reduce_rows, to_ragged_bytes
from waybill.llm.batches import text_of, use_small_batches, with_batch_columns
from waybill.llm.pruning import keep_most_frequent
from waybill.operators.rows import first_per_key, union_by_name
from waybill.operators.skew import lookup_join
from waybill.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_ORDER = 6

_BYTE_BITS = 9
_MIN_GRAM_BY_ORDER = 2 ** (_BYTE_BITS * np.arange(MAX_ORDER + 1))
_COUNTS_PER_TASK = 1_000_000
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """Static PPM model for one language, using escape method C and full exclusion.

    A context seen ``n`` times with ``d`` distinct next bytes has escape probability
    ``d / (n + d)``. Its bytes are a subset of those of the next shorter context, so excluding them
    there only rescales that context. The scale factor is included in the escape cost.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` must be sorted and contain the backoff gram of each entry."""
        self._grams = grams
        self._contexts, context_idx = np.unique(
            grams >> _BYTE_BITS, return_inverse=True
        )
        escape_counts = np.bincount(context_idx)
        mass = np.bincount(context_idx, counts) + escape_counts
        self._gram_bits = np.log2(mass[context_idx] / counts)

        excluded = np.bincount(
            context_idx, counts[np.searchsorted(grams, _backoff_grams(grams))]
        )
        backoff_mass = mass[
            np.searchsorted(self._contexts, _backoff_grams(self._contexts))
        ]
        # The empty context backs off to a uniform distribution over all 256 bytes.
        excluded[0], backoff_mass[0] = escape_counts[0], 256
        self._escape_bits = np.log2(
            mass / escape_counts * (1 - excluded / backoff_mass)
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            idx, is_seen = _lookup_sorted(self._grams, grams)
            bits[pending[is_seen]] += self._gram_bits[idx[is_seen]]
            pending = pending[~is_seen]
            grams = grams[~is_seen]
            idx, is_seen = _lookup_sorted(self._contexts, grams >> _BYTE_BITS)
            bits[pending[is_seen]] += self._escape_bits[idx[is_seen]]
            grams = _backoff_grams(grams)
            bits[pending[grams == 0]] += 8
            pending = pending[grams > 0]
            grams = grams[grams > 0]
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """In-memory context trees, one per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with a row per language and a column per full text."""
        grams, offsets = _grams(texts, self.order)
        unique_grams, inverse = _unique_with_inverse(grams)
        bits = (
            tree.code_lengths(unique_grams).take(inverse)
            for tree in self.trees.values()
        )
        return np.array(
            [reduce_rows(np.add, byte_costs, offsets) for byte_costs in bits]
        )


@dataclass(frozen=True)
class StoredLanguageModels:
    """``ContextTree`` costs stored as tables, for models too large to broadcast."""

    order: int
    names: list[str]
    gram_bits: DataFrame
    escape_bits: DataFrame
    common_grams: DataFrame

    def code_lengths(self, grams: DataFrame) -> DataFrame:
        """Return the ``bits`` for the last byte of each distinct ``gram``, in ``names`` order."""
        suffixes = (
            grams.select("gram")
            .distinct()
            .withColumn("end", F.explode(_gram_suffixes(self.order)))
        )
        costs = (
            suffixes.select("end")
            .distinct()
            .withColumn("context", F.shiftright("end", _BYTE_BITS))
            .withColumn("lang", F.explode(F.lit(self.names)))
            .join(
                self.gram_bits.withColumnRenamed("gram", "end"), ["lang", "end"], "left"
            )
            .join(self.escape_bits, ["lang", "context"], "left")
        )
        is_seen = F.col("gram_bits").isNotNull()
        escape_cost = F.coalesce(
            F.sum(F.when(~is_seen, F.col("escape_bits"))), F.lit(0.0)
        )
        byte_cost = F.coalesce(
            F.max_by("gram_bits", F.when(is_seen, F.col("end"))), F.lit(8.0)
        )
        return (
            lookup_join(suffixes, costs, "end")
            .groupBy("gram", "lang")
            .agg((escape_cost + byte_cost).alias("bits"))
            .groupBy("gram")
            .agg(
                F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias(
                    "bits"
                )
            )
        )


def train_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels | StoredLanguageModels:
    """Train a model per non-null ``lang`` on full texts, with contexts of up to ``order`` bytes.

    No grams are pruned. Models with up to ``max_grams`` grams in total are collected and broadcast,
    at 32 bytes per gram. Larger models stay in tables and produce the same code lengths through
    joins, which is slower. Languages with only empty texts are skipped.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    use_small_batches(docs.sparkSession)
    partial_counts = (
        docs.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string").alias("lang"), text_of().alias("text"))
        .mapInArrow(
            lambda batches: _count(batches, order), "lang string, gram long, count long"
        )
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("gram", F.explode(_gram_suffixes(order)))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count")),
        "language-grams",
    )
    if counts.count() > max_grams:
        return _build_stored_models(counts, order, max_grams)
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["count"].to_numpy())
        for language, rows in _group_by_language(counts.toArrow().sort_by("gram"))
    }
    return LanguageModels(order, trees)


def identify_language(
    docs: DataFrame, models: LanguageModels | StoredLanguageModels
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

    Predictions use only the text, assume a uniform prior, and break ties by the lowest language
    name. Texts without letters, or all texts if no language was trained, get ``und`` with score 0
    and null ``bits_per_byte``. A high ``bits_per_byte`` suggests a language not seen in training.
    """
    if isinstance(models, StoredLanguageModels):
        return _identify_by_join(docs, models)

    def predict_batch(texts: pa.Array) -> tuple:
        languages = list(models.trees)
        byte_counts = _scorable_byte_counts(texts)
        return _classify_texts(
            languages, byte_counts, lambda mask: models.code_lengths(texts.filter(mask))
        )

    return with_batch_columns(docs, _PREDICTION_SCHEMA, predict_batch, text_of())


def _scorable_byte_counts(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 if it contains no letters."""
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    return pc.binary_length(texts).to_numpy() * has_letter


def _classify_texts(
    languages: list[str], byte_counts: np.ndarray, code_lengths: Callable
) -> tuple:
    """Return language, score and bits per byte. ``code_lengths`` takes a mask of texts to score."""
    predictions = np.full(len(byte_counts), UNDETERMINED, object)
    scores, bits_per_byte = np.zeros((2, len(byte_counts)))
    is_scorable = (byte_counts > 0) & (len(languages) > 0)
    if is_scorable.any():
        bits = code_lengths(is_scorable)
        predictions[is_scorable] = np.array(languages, object)[bits.argmin(axis=0)]
        scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        bits_per_byte[is_scorable] = bits.min(axis=0) / byte_counts[is_scorable]
    return predictions, scores, pa.array(bits_per_byte, mask=~is_scorable)


def _build_stored_models(
    counts: DataFrame, order: int, max_grams: int
) -> StoredLanguageModels:
    """Compute the gram and escape costs in Spark. Each context has at most 256 rows."""
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    mass = F.sum(F.col("count") + 1).over(Window.partitionBy("lang", "context"))
    grams = counts.withColumn("context", F.shiftright("gram", _BYTE_BITS)).withColumn(
        "mass", mass
    )
    gram_bits = F.log2(F.col("mass") / F.col("count")).alias("gram_bits")

    backoff_gram = F.array_max(
        F.filter(_gram_suffixes(order), lambda suffix: suffix < F.col("gram"))
    )
    backoff_stats = grams.select("lang", "gram", "count", "mass")
    # The empty context backs off to a uniform distribution over all 256 bytes.
    excluded = F.coalesce(F.sum("next_count") / F.max("next_mass"), F.count("*") / 256)
    escape_costs = (
        grams.withColumn("next", backoff_gram)
        .join(
            backoff_stats.toDF("lang", "next", "next_count", "next_mass"),
            ["lang", "next"],
            "left",
        )
        .groupBy("lang", "context")
        .agg(F.log2(F.max("mass") / F.count("*") * (1 - excluded)).alias("escape_bits"))
    )
    return StoredLanguageModels(
        order,
        languages,
        materialize_as_parquet(grams.select("lang", "gram", gram_bits), "gram-bits"),
        materialize_as_parquet(escape_costs, "escape-bits"),
        keep_most_frequent(counts, "lang", max_grams // len(languages)),
    )


def _identify_by_join(docs: DataFrame, models: StoredLanguageModels) -> DataFrame:
    """Predict languages, scoring common grams map-side and shuffling only the rest for a join."""
    languages, order = models.names, models.order
    common_costs = models.code_lengths(models.common_grams).toArrow().sort_by("gram")
    # Gram 0 never occurs in a text, so it serves as a zero-cost sentinel for uncommon grams.
    common_grams = np.pad(common_costs["gram"].to_numpy(), (1, 0))
    flat_bits = np.pad(
        pc.list_flatten(common_costs["bits"]).to_numpy(), (len(languages), 0)
    )

    def score_common_grams(texts: pa.Array) -> tuple:
        grams, offsets = _grams(texts, order)
        unique_grams, inverse = _unique_with_inverse(grams)
        idx = np.multiply(*_lookup_sorted(common_grams, unique_grams)).take(inverse)
        costs_by_language = flat_bits.reshape(-1, len(languages)).T
        bits = np.array(
            [reduce_rows(np.add, costs[idx], offsets) for costs in costs_by_language]
        )
        uncommon_grams = np.split(
            grams[idx == 0], lengths_to_offsets(idx == 0)[offsets[1:-1]]
        )
        return _scorable_byte_counts(texts), bits.T.tolist(), uncommon_grams

    def predict_batch(byte_counts: pa.Array, total_bits: pa.Array) -> tuple:
        bits = total_bits.flatten().to_numpy().reshape(-1, len(languages))
        return _classify_texts(
            languages, byte_counts.to_numpy(), lambda mask: bits[mask].T
        )

    # Use a hash as the join key so that exploded gram rows do not each carry the full text.
    join_key = F.xxhash64(text_of()).alias("key")
    texts = docs.select(join_key, text_of().alias("text"))
    schema = "size long, bits array<double>, rest array<long>"
    partial_costs = with_batch_columns(texts, schema, score_common_grams, "text").drop(
        "text"
    )
    partial_costs = materialize_as_parquet(
        first_per_key(partial_costs, ["key"], ["size"]), "text-grams"
    )
    uncommon = partial_costs.select("key", F.explode("rest").alias("gram"))
    uncommon_costs = lookup_join(
        uncommon,
        materialize_as_parquet(models.code_lengths(uncommon), "uncommon-bits"),
        "gram",
    )
    total_bits = F.array(*(F.sum(F.col("bits")[i]) for i in range(len(languages))))
    totals = (
        union_by_name([partial_costs.drop("rest"), uncommon_costs.drop("gram")])
        .groupBy("key")
        .agg(F.max("size").alias("size"), total_bits.alias("bits"))
    )
    predictions = with_batch_columns(
        totals, _PREDICTION_SCHEMA, predict_batch, "size", "bits"
    ).drop("size", "bits")
    prediction_cols = predictions.drop("key").columns
    keyed_docs = docs.drop(*prediction_cols).select(
        join_key, F.struct("*").alias("row")
    )
    return lookup_join(keyed_docs, predictions, "key").select("row.*", *prediction_cols)


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Count the longest gram at each byte, pre-aggregating within the task as memory allows."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            ["lang", "gram", "count"]
        )

    buffer = []
    for batch in batches:
        for language, rows in _group_by_language(batch):
            grams, counts = np.unique(
                _grams(rows["text"], order)[0], return_counts=True
            )
            language_col = pa.repeat(language, len(grams))
            buffer.append(
                pa.table({"lang": language_col, "gram": grams, "count": counts})
            )
        if sum(map(len, buffer)) > _COUNTS_PER_TASK:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _COUNTS_PER_TASK // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _group_by_language(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for language in sorted(rows["lang"].unique().to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram ending at each byte, and text offsets. Contexts stop at text boundaries."""
    data, offsets = to_ragged_bytes(texts)
    symbols = np.pad(data.astype(np.uint16) + 1, (order, 0))
    grams = np.zeros(len(data), np.int64)
    for start in range(order + 1):
        grams <<= _BYTE_BITS
        grams |= symbols[start : start + len(data)]
    for context_length in range(order):
        idx = offsets[:-1] + context_length
        grams[idx[idx < offsets[1:]]] %= _MIN_GRAM_BY_ORDER[context_length + 1]
    return grams, offsets


def _unique_with_inverse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique grams and the indices that reconstruct the input."""
    encoded = pa.array(grams).dictionary_encode()
    # Each unique gram is scored once, and sorting makes the binary searches cache-friendly.
    unique_grams, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_grams, rank.take(encoded.indices.to_numpy())


def _gram_suffixes(order: int) -> Column:
    """Return an array of all suffixes of the ``gram`` column, including the gram itself."""
    masks = (2 ** (_BYTE_BITS * size) - 1 for size in range(1, order + 2))
    return F.array_distinct(F.array(*map(F.col("gram").bitwiseAND, masks)))


def _backoff_grams(grams: np.ndarray) -> np.ndarray:
    """Drop the oldest byte from each gram."""
    order = np.searchsorted(_MIN_GRAM_BY_ORDER[1:], grams, side="right")
    return grams & (_MIN_GRAM_BY_ORDER[order] - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == queries
