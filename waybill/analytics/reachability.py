"""Track cleaning based on chains of GPS fixes, each reachable from the previous one.

These algorithms are sequential, but each group is limited to one courier-day plus an overlap of
the minutes before it. Only fixes in the overlap can link two days, so days are processed
independently and then stitched together using a few boundary rows each.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.tracks import MAX_SPEED_MPS, MAX_STEP_S
from waybill.functions.geo import METRES_PER_DEGREE, array_distance_m
from waybill.operators.groups import map_sorted_groups
from waybill.operators.timelines import BLOCK, BLOCK_S, with_overlapping_blocks
from waybill.session import materialize

COURIER_DAY_KEYS = ["courier_id", BLOCK]

# Sentinel used when no fix retained before the day is recent enough to affect it.
NO_ENTRY_FIX = np.iinfo(np.int64).min

_OUTCOME_SCHEMA = (
    f"courier_id string, {BLOCK} long, entry long, exit long, dropped long"
)
_ENTRY_SCHEMA = f"courier_id string, {BLOCK} long, entry long, dropped long"
_TRACK_END_SCHEMA = (
    f"courier_id string, t long, lat double, lon double, {BLOCK} long, end long"
)
_DESPIKED_SCHEMA = (
    "courier_id string, t long, lat double, lon double, dropped_before long"
)


def despike_tracks(fixes: DataFrame) -> DataFrame:
    """Return the fixes reachable from the last retained fix, each with a ``dropped_before`` count.

    A day's outcome depends only on its entry fix: the last retained fix in the overlap, if any.
    Outcomes are first computed for every candidate entry, then chained across days to resolve
    the actual entries. Each day is then filtered starting from its actual entry.
    """
    days = _partition_by_courier_day(fixes)
    outcomes = map_sorted_groups(
        days, COURIER_DAY_KEYS, ["t"], _compute_day_outcomes, _OUTCOME_SCHEMA
    )
    entries = map_sorted_groups(
        outcomes, ["courier_id"], [BLOCK, "entry"], _resolve_day_entries, _ENTRY_SCHEMA
    )
    reachable_fixes = map_sorted_groups(
        days.join(entries, COURIER_DAY_KEYS, "left"),
        COURIER_DAY_KEYS,
        ["t"],
        _filter_reachable_fixes,
        _DESPIKED_SCHEMA,
    )
    event_time = F.timestamp_seconds("t").alias("event_time")
    return reachable_fixes.select(
        "courier_id", event_time, "lat", "lon", "dropped_before"
    )


def split_shared_logins(fixes: DataFrame) -> DataFrame:
    """Add ``track_ended_at`` to each fix; together with the courier it identifies a device's track.

    Each fix is assigned to the most recently extended track that can reach it within
    ``MAX_STEP_S``, or starts a new track, so no track contains an implausible step. Devices within
    reach of each other cannot be distinguished.
    """
    daily_ends = materialize(
        map_sorted_groups(
            _partition_by_courier_day(fixes),
            COURIER_DAY_KEYS,
            ["t"],
            _find_daily_track_ends,
            _TRACK_END_SCHEMA,
        )
    )
    is_overlap = F.col("t") < F.col(BLOCK) * BLOCK_S
    handovers = daily_ends.where(is_overlap).select("courier_id", "t", "end")
    final_ends = map_sorted_groups(
        handovers,
        ["courier_id"],
        ["t"],
        _propagate_track_ends,
        handovers.schema.toDDL(),
    )
    return (
        daily_ends.where(~is_overlap)
        .join(
            final_ends.toDF("courier_id", "end", "last_end"),
            ["courier_id", "end"],
            "left",
        )
        .withColumn("event_time", F.timestamp_seconds("t"))
        .withColumn(
            "track_ended_at", F.timestamp_seconds(F.coalesce("last_end", "end"))
        )
        .select("courier_id", "event_time", "lat", "lon", "track_ended_at")
    )


def _partition_by_courier_day(fixes: DataFrame) -> DataFrame:
    epoch_fixes = fixes.select(
        "courier_id", F.unix_seconds("event_time").alias("t"), "lat", "lon"
    )
    return with_overlapping_blocks(epoch_fixes, F.col("t"), MAX_STEP_S).repartition(
        *COURIER_DAY_KEYS
    )


def _find_chain_ends(successor: np.ndarray) -> np.ndarray:
    """Return the last index in each fix's successor chain, using pointer jumping."""
    while (successor[successor] != successor).any():
        successor = successor[successor]
    return successor


def _find_successors(
    days: pd.DataFrame, starts: np.ndarray, is_exclusive: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each fix's successor and of the last fix in its day.

    The successor is the first later fix that would be retained if this one were the last retained.
    A fix with no successor in its day points to itself. If ``is_exclusive``, a fix is assigned only
    to its latest candidate predecessor, and the other candidates continue searching.
    """
    t, lat, lon = (days[name].to_numpy() for name in ("t", "lat", "lon"))
    ends = np.append(starts[1:], len(days))
    last_idx = np.repeat(ends - 1, ends - starts)
    successor = np.arange(len(days))
    is_assigned = np.zeros(len(days), dtype=bool)
    pending = np.flatnonzero(successor < last_idx)
    offset = 1
    while len(pending):
        candidates = pending + offset
        seconds = t[candidates] - t[pending]
        # The difference in latitude alone rules out most fixes from a login's other devices.
        metres = np.abs(lat[candidates] - lat[pending]) * METRES_PER_DEGREE
        is_close = metres <= MAX_SPEED_MPS * seconds + 1
        src, dst = pending[is_close], candidates[is_close]
        metres[is_close] = array_distance_m(lat[src], lon[src], lat[dst], lon[dst])
        is_successor = (seconds > MAX_STEP_S) | (metres <= MAX_SPEED_MPS * seconds)
        if is_exclusive:
            is_successor &= (seconds > MAX_STEP_S) | ~is_assigned[candidates]
            is_assigned[candidates[is_successor]] = True
        successor[pending[is_successor]] = candidates[is_successor]
        pending = pending[~is_successor & (candidates < last_idx[pending])]
        offset = offset + 1
    return successor, last_idx


def _flag_overlap_and_first_fixes(
    days: pd.DataFrame, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for overlap fixes from the previous day and each day's first non-overlap fix."""
    is_overlap = (days["t"] < days[BLOCK] * BLOCK_S).to_numpy()
    is_start_or_after_overlap = np.roll(is_overlap, 1)
    is_start_or_after_overlap[starts] = True
    return is_overlap, is_start_or_after_overlap & ~is_overlap


def _compute_day_outcomes(days: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Compute the day's last retained fix and trailing drop count for each candidate entry."""
    successor, last_idx = _find_successors(days, starts)
    chain_ends = _find_chain_ends(successor)
    is_overlap, is_first = _flag_overlap_and_first_fixes(days, starts)
    t = days["t"].to_numpy()
    outcomes = days[COURIER_DAY_KEYS].assign(
        entry=np.where(is_overlap, t, NO_ENTRY_FIX),
        exit=t[chain_ends],
        dropped=last_idx - chain_ends,
    )
    return outcomes[is_overlap | is_first]


def _resolve_day_entries(outcomes: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Resolve each courier-day's actual entry fix and the drop count carried into that day.

    A day with only overlap fixes may lack the actual entry. It retains no fixes and is omitted.
    """
    outcomes_by_day = {}
    for courier, block, entry, *outcome in outcomes.itertuples(index=False, name=None):
        outcomes_by_day.setdefault((courier, block), {})[entry] = outcome
    state, entries = {}, []
    for (courier, block), outcome_by_entry in outcomes_by_day.items():
        last_retained, dropped_count = state.get(courier, (NO_ENTRY_FIX, 0))
        entry = last_retained if last_retained in outcome_by_entry else NO_ENTRY_FIX
        if entry in outcome_by_entry:
            entries.append((courier, block, entry, dropped_count))
            state[courier] = outcome_by_entry[entry]
    return pd.DataFrame(entries, columns=[*COURIER_DAY_KEYS, "entry", "dropped"])


def _filter_reachable_fixes(days: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Return the non-overlap fixes on the successor chain from each day's actual entry fix."""
    successor, _ = _find_successors(days, starts)
    is_overlap, is_first = _flag_overlap_and_first_fixes(days, starts)
    is_entry = np.where(
        days["entry"] == NO_ENTRY_FIX, is_first, days["entry"] == days["t"]
    )
    # Pointer jumping doubles the stride, marking a chain in O(log n) passes.
    is_retained, jump = is_entry.copy(), successor
    while not is_retained[successor[is_retained]].all():
        is_retained[jump[is_retained]] = True
        jump = jump[jump]
    retained_idx = np.flatnonzero(is_retained)
    gap_sizes = np.diff(retained_idx, prepend=0) - 1
    dropped_counts = np.where(
        is_entry[retained_idx],
        days["dropped"].iloc[retained_idx].astype(int),
        gap_sizes,
    )
    result = days.iloc[retained_idx][["courier_id", "t", "lat", "lon"]].assign(
        dropped_before=dropped_counts
    )
    return result[~is_overlap[retained_idx]]


def _find_daily_track_ends(days: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Label each fix with the end time of its track within the day."""
    successor, _ = _find_successors(days, starts, is_exclusive=True)
    t = days["t"].to_numpy()
    next_in_track = np.where(
        t[successor] - t <= MAX_STEP_S, successor, np.arange(len(t))
    )
    return days.assign(end=t[_find_chain_ends(next_in_track)])


def _propagate_track_ends(handovers: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Resolve each overlap fix's final track end across all subsequent days."""
    final_ends = {}
    for courier, t, end in handovers[::-1].itertuples(index=False, name=None):
        final_ends[courier, t] = final_ends.get((courier, end), end)
    return handovers.assign(end=list(final_ends.values())[::-1])
