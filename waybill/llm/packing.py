"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so one global packing plan is built from the length
histogram, which has at most ``capacity`` entries. Each piece is then assigned a slot by its rank
among pieces of the same length. No tokens are wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.chunks import ID_TYPE, count_token_ids
from waybill.operators.rows import create_small_table
from waybill.operators.timelines import BLOCK, with_running
from waybill.session import materialize_as_parquet, task_count

# A slot maps a rank range of equal-length pieces to consecutive sequences, per_sequence at a time.
_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Return a row per ``piece`` of each document, with ``start``, ``length`` and binary ``ids``.

    Only documents longer than ``capacity`` are split, and only the first piece (number 0) can be
    shorter than ``capacity``. Documents with null or empty ``ids`` produce no rows.
    """
    n_tokens = count_token_ids("ids")
    piece = F.col("piece")
    last_piece = F.floor((n_tokens - 1) / capacity)
    end = n_tokens - (last_piece - piece) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring(
        "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
    )
    piece_indices = F.when(n_tokens > 0, F.sequence(F.lit(0), last_piece.cast("int")))
    return encoded.withColumn("piece", F.explode(piece_indices)).withColumns(
        {"start": start, "length": end - start, "ids": ids}
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Every row gets a
    unique position, including duplicate rows and rows with a null ``doc_id``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Rank within salted blocks to handle skew: a third of all pieces may have the same length.
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(4 * task_count(pieces.sparkSession))
    )
    salted = materialize_as_parquet(
        pieces.select(
            "length", "doc_id", "piece", salt.alias(BLOCK), F.struct("*").alias("row")
        ),
        "pieces",
    )
    plan = best_two_fit(dict(salted.groupBy("length").count().collect()), capacity)
    slots = create_small_table(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)

    ranked = with_running(
        salted, ["length"], ["doc_id", "piece"], sums={"so_far": F.lit(1)}
    )
    length = F.col("length")
    rank = F.col("so_far") - 1
    per_sequence = F.col("per_sequence")
    rank_in_slot = rank - F.col("first_rank")
    join_condition = (
        (length == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank < F.col("end_rank"))
    )
    return ranked.join(F.broadcast(slots), join_condition).select(
        "row.*",
        (F.col("first_sequence") + F.floor(rank_in_slot / per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % per_sequence * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return a plan of packing patterns (piece counts by length), each with its repeat count.

    A pattern repeats until too few pieces of one of its lengths remain, so the plan size depends
    on the capacity rather than the number of pieces.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan = []
    while remaining.any():
        pattern = Counter(_fill_sequence(remaining.copy(), capacity))
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= [count * repeats for count in pattern.values()]
        plan.append((pattern, repeats))
    return plan


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    """Greedily add the longest piece that fits, then try replacing the last with a tighter pair.

    Short pieces are needed to fill gaps in later sequences, so the pair is as balanced as possible
    and both pieces must be longer than a sixth of the capacity.
    """
    selected, free_space = [], capacity
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        selected.append(int(candidates[-1]))
        remaining[selected[-1]] -= 1
        free_space -= selected[-1]
    smallest = selected[-1]
    for total in range(smallest + free_space, smallest, -1):
        shorter = np.arange(total // 2, capacity // 6, -1)
        longer = total - shorter
        is_available = (remaining[shorter] > (shorter == longer)) & (
            remaining[longer] > 0
        )
        if is_available.any():
            best_idx = is_available.argmax()
            return [*selected[:-1], int(longer[best_idx]), int(shorter[best_idx])]
    return selected


def _iter_slots(plan: list[tuple[Counter, int]]) -> Iterator[tuple]:
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
