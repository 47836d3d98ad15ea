"""Near-duplicate detection using MinHash LSH buckets and exact Jaccard similarity.

Any two similar documents that share a bucket end up in the same group, without enumerating all
pairs in large buckets:

1. Documents with identical shingle sets are deduplicated, keeping the first.
2. Each bucket member is compared with the bucket's most central member. This connects most of
   each group with a number of comparisons linear in its size.
3. Oversized buckets with the same centre are merged, so a member appears once, not once per band.
4. Only buckets that still span multiple groups remain, and only cross-group pairs are compared.
   Members of oversized buckets are first re-bucketed by prefix filtering (Xiao, Wang, Lin and Yu,
   2008), which has no false negatives and prunes documents that merely share a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import is_run_start, lengths_to_offsets, offsets_to_row_indices
from waybill.llm.batches import text_of, with_batch_columns
from waybill.llm.minhash import CirculantMinHash, shingle_sets
from waybill.operators.graphs import connected_components
from waybill.operators.rows import first_per_key
from waybill.operators.skew import lookup_join, salted_join
from waybill.session import materialize_as_parquet

_MEMBER_SCHEMA = "doc_id long, component long, n_shingles long"
_MEMBERS_PER_SALT = 200


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
    crowded_size: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if their Jaccard similarity, verified on the full shingle sets, is at
    least ``min_percent``. Each component is identified by its lowest ``doc_id``, which is the
    document kept. Documents with no words or a null id are never linked and always kept. Rows with
    duplicate ids each produce an output row. ``crowded_size`` only selects which exact strategy
    handles a bucket and does not affect the result.
    """
    matcher = _JaccardMatcher(shingle_words, min_percent)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    signatures = materialize_as_parquet(matcher.signed(texts, minhash), "signatures")
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")

    members = materialize_as_parquet(
        _bucket_members(first_per_key(eligible, ["set_key"], ["doc_id"])), "buckets"
    )
    texts = materialize_as_parquet(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts"
    )
    centre_pairs = materialize_as_parquet(_pair_with_centres(members), "spokes")
    components = connected_components(matcher.confirmed(centre_pairs, texts))

    unresolved = materialize_as_parquet(
        _unresolved_members(
            _merge_crowded_buckets(members, centre_pairs, crowded_size), components
        ),
        "undecided",
    )
    is_oversized = F.col("is_crowded")
    oversized_members = (
        unresolved.where(is_oversized).select("doc_id", "component").distinct()
    )
    set_sizes = eligible.select(
        "doc_id", "n_shingles", F.col("n_shingles").alias("reach")
    )
    small_buckets = (
        unresolved.where(~is_oversized)
        .drop("is_crowded")
        .join(set_sizes.distinct(), "doc_id")
    )
    candidates = materialize_as_parquet(
        small_buckets.unionByName(
            matcher.prefixes(texts.join(oversized_members, "doc_id"))
        ),
        "prefixes",
    )
    cross_group_edges = matcher.confirmed(
        matcher.pairs_across_groups(candidates), texts
    )
    components = connected_components(
        components.toDF("source", "target").union(cross_group_edges)
    )

    representatives = eligible.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    set_components = representatives.join(components, "node", "left")
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    return signatures.join(set_components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents ``find_near_duplicate_groups`` keeps, deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members and ``size`` of each ``bucket`` with more than one document."""
    exploded = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        exploded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return lookup_join(exploded, bucket_sizes, "bucket")


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the largest total bucket size.

    Totals are summed over all bands. ``size`` is that of the largest bucket producing the pair.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    centres = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("target"))
    )
    pairs = lookup_join(members, centres, "bucket").where("doc_id != target")
    return pairs.groupBy(F.col("doc_id").alias("source"), "target").agg(
        F.max("size").alias("size")
    )


def _merge_crowded_buckets(
    members: DataFrame, centre_pairs: DataFrame, crowded_size: int
) -> DataFrame:
    """Return the members of buckets with unchecked pairs, merging oversized buckets by centre."""
    is_oversized = F.col("size") > crowded_size
    small_buckets = members.where(~is_oversized & (F.col("size") > 2)).select(
        "doc_id", "bucket", is_oversized
    )
    endpoints = F.explode(F.array("source", "target"))
    merged_buckets = (
        centre_pairs.where(is_oversized)
        .select(endpoints, "target", is_oversized)
        .distinct()
    )
    return small_buckets.union(merged_buckets).toDF("doc_id", "bucket", "is_crowded")


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, with their ``component``."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    is_mixed = F.min("component") != F.max("component")
    mixed_buckets = (
        labelled.groupBy("bucket").agg(is_mixed.alias("is_mixed")).where("is_mixed")
    )
    return lookup_join(labelled, mixed_buckets.select("bucket"), "bucket")


class _JaccardMatcher:
    """Matching steps that depend on the shingle size and the Jaccard similarity threshold."""

    def __init__(self, shingle_words: int, min_percent: int):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is from 1 to 100 percent"
            )
        self._words = shingle_words
        self._percent = min_percent

    def signed(self, texts: DataFrame, minhash: CirculantMinHash) -> DataFrame:
        """Replace each text with its shingle count, a 128-bit ``set_key`` and LSH ``buckets``."""

        def compute_signatures(batch: pa.Array) -> tuple:
            sets = shingle_sets(batch, self._words)
            keys = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            return list(map(len, sets)), keys, list(minhash.buckets(sets))

        schema = "n_shingles long, set_key binary, buckets array<long>"
        return with_batch_columns(texts, schema, compute_signatures, "text").drop(
            "text"
        )

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep pairs whose full sets meet the threshold. Work is partitioned by ``source``."""

        def compute_overlap(*text_cols: pa.Array) -> tuple:
            set_pairs = list(
                zip(*(shingle_sets(text_col, self._words) for text_col in text_cols))
            )
            overlaps = [
                len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs
            ]
            return overlaps, [len(a) + len(b) for a, b in set_pairs]

        for endpoint in ("target", "source"):
            pairs = pairs.join(texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
        scored_pairs = with_batch_columns(
            pairs,
            "common long, sizes long",
            compute_overlap,
            "source_text",
            "target_text",
        )
        is_similar = self._is_enough(F.col("common"), F.col("sizes"))
        return scored_pairs.where(is_similar).select("source", "target")

    def prefixes(self, docs: DataFrame) -> DataFrame:
        """Emit a ``bucket`` for each shingle that could be the rarest one a similar pair shares.

        ``reach`` counts the document's shingles from that one onward, an upper bound on the overlap.
        Each shingle is shuffled once per ``block`` of documents, however many of them contain it.
        """

        def build_inverted_index(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = shingle_sets(batch["text"], self._words)
                shingles = np.concatenate(sets).view(np.int64)
                sizes = list(map(len, sets))
                members = batch.drop_columns("text").append_column(
                    "n_shingles", pa.array(sizes)
                )
                order = np.argsort(shingles)
                starts = np.flatnonzero(is_run_start(shingles[order]))
                postings = members.to_struct_array().take(
                    offsets_to_row_indices(lengths_to_offsets(sizes))[order]
                )
                posting_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(order)), postings
                )
                block = pa.repeat(batch["doc_id"][0], len(starts))
                buckets = shingles[order[starts]]
                yield pa.record_batch(
                    {"block": block, "bucket": buckets, "holders": posting_lists}
                )

        def select_prefixes(posting_lists: pa.Table) -> pa.Table:
            posting_lists = posting_lists.sort_by(
                [("count", "descending"), ("bucket", "ascending")]
            )
            postings = pa.Table.from_struct_array(
                pc.list_flatten(posting_lists["holders"])
            )
            buckets = posting_lists["bucket"].take(
                pc.list_parent_indices(posting_lists["holders"])
            )
            max_overlap = (
                postings.to_pandas().groupby("doc_id").cumcount().to_numpy() + 1
            )
            bucketed = postings.append_column("bucket", buckets).append_column(
                "reach", pa.array(max_overlap)
            )
            return bucketed.filter(
                100 * max_overlap >= self._percent * postings["n_shingles"].to_numpy()
            )

        texts = docs.select("doc_id", "component", "text")
        schema = f"block long, bucket long, holders array<struct<{_MEMBER_SCHEMA}>>"
        posting_lists = materialize_as_parquet(
            texts.mapInArrow(build_inverted_index, schema), "shingles"
        )
        doc_frequencies = posting_lists.groupBy("bucket").agg(
            F.sum(F.size("holders")).alias("count")
        )
        shared_shingles = lookup_join(
            posting_lists, doc_frequencies.where("count > 1"), "bucket"
        )
        return shared_shingles.groupBy("block").applyInArrow(
            select_prefixes, f"{_MEMBER_SCHEMA}, bucket long, reach long"
        )

    def pairs_across_groups(self, members: DataFrame) -> DataFrame:
        """Return each bucket's cross-group candidate pairs, pruned by set size and overlap bound.

        One side is always outside the bucket's largest group, which avoids self-joining that group.
        That side skips documents that cannot meet the threshold even with the bucket's smallest set.
        """
        bucket_stats = (
            members.groupBy("bucket", "component")
            .agg(F.count("*").alias("count"), F.min("n_shingles").alias("fewest"))
            .groupBy("bucket")
            .agg(
                F.max_by("component", F.struct("count", "component")).alias("largest"),
                F.min("fewest").alias("fewest"),
            )
        )
        minority_members = (
            lookup_join(members, bucket_stats, "bucket")
            .where("component != largest")
            .where(
                self._is_enough(F.col("reach"), F.col("n_shingles") + F.col("fewest"))
            )
            .select("bucket", F.struct("*").alias("other"))
        )
        max_overlap = F.least("reach", "other.reach")
        return (
            salted_join(members, minority_members, "bucket", "inner", _MEMBERS_PER_SALT)
            .where("component = other.largest OR component < other.component")
            .where(
                self._is_enough(
                    max_overlap, F.col("n_shingles") + F.col("other.n_shingles")
                )
            )
            .select(
                F.col("doc_id").alias("source"), F.col("other.doc_id").alias("target")
            )
            .distinct()
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self._percent * (total_size - overlap)
