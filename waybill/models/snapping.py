"""Snap GPS fixes to the nearest road segment within a partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waybill.functions import geo


def snap_batches(
    batches: Iterator[pa.RecordBatch], within_m: float
) -> Iterator[pa.RecordBatch]:
    """Yield each ``fix`` with its nearest ``segment`` (or null), ``along`` fraction and ``offset_m``.

    Rows must be sorted by tile: first the segments with their bounding ``box`` of cells, then the
    fixes with their ``cell``. Only one tile's segments are buffered across batches, regardless of
    the number of fixes.
    """
    buffered, prev_was_fix = [], True
    for batch in batches:
        is_fix = batch["fix"].is_valid().to_numpy(zero_copy_only=False)
        segments = pa.Table.from_batches([*buffered, batch.filter(~is_fix)])
        if is_fix.any():
            yield _snap_to_segments(batch.filter(is_fix), segments, within_m)
        follows_fix = np.append(prev_was_fix, is_fix[:-1])
        if len(tile_starts := np.flatnonzero(follows_fix & ~is_fix)):
            buffered, batch = [], batch.slice(tile_starts[-1])
        if not is_fix.all():
            buffered.append(batch.filter(batch["fix"].is_null()))
        prev_was_fix = is_fix[-1]


def _snap_to_segments(
    fixes: pa.RecordBatch, segments: pa.Table, within_m: float
) -> pa.RecordBatch:
    lines, boxes = (segments[name].combine_chunks() for name in ("segment", "box"))
    fix_idx, line_idx = _match_cells_to_boxes(
        _to_matrix(fixes["cell"], 2), _to_matrix(boxes, 4)
    )
    lat, lon = (fixes["fix"].field(axis).to_numpy() for axis in ("lat", "lon"))
    node_a, node_b, lat_a, lon_a, lat_b, lon_b = (
        values.to_numpy() for values in lines.flatten()
    )

    lon_scale = np.cos(np.radians(lat))[fix_idx]
    x = (lon[fix_idx] - lon_a[line_idx]) * lon_scale
    y = lat[fix_idx] - lat_a[line_idx]
    east = (lon_b - lon_a)[line_idx] * lon_scale
    north = (lat_b - lat_a)[line_idx]
    length_sq = east * east + north * north
    fraction = np.divide(
        x * east + y * north, length_sq, np.ones(len(fix_idx)), where=length_sq > 0
    ).clip(0, 1)
    offset_m = (
        np.sqrt((x - fraction * east) ** 2 + (y - fraction * north) ** 2)
        * geo.METRES_PER_DEGREE
    )

    min_offset_m = np.full(len(fixes), float(within_m))
    np.minimum.at(min_offset_m, fix_idx, offset_m)
    nearest = np.flatnonzero(offset_m == min_offset_m[fix_idx])
    nearest = nearest[
        np.lexsort((node_b[line_idx[nearest]], node_a[line_idx[nearest]]))
    ]
    snapped_idx, first_idx = np.unique(fix_idx[nearest], return_index=True)
    match_idx = np.full(len(fixes), -1)
    match_idx[snapped_idx] = nearest[first_idx]
    match_idx = pa.array(match_idx, mask=match_idx < 0)
    line_idx, fraction, offset_m = (
        pa.array(values).take(match_idx) for values in (line_idx, fraction, offset_m)
    )
    return pa.RecordBatch.from_pydict(
        {
            "fix": fixes["fix"],
            "segment": lines.take(line_idx),
            "along": fraction,
            "offset_m": offset_m,
        }
    )


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _match_cells_to_boxes(
    cells: np.ndarray, boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and box indices of every pair where the bounding box contains the cell."""
    south, north, west, east = boxes.T
    width = east - west + 1
    box_idx, offset = _repeat_indices((north - south + 1) * width)
    box_keys = geo.cell_offset(
        south[box_idx] + offset // width[box_idx],
        west[box_idx] + offset % width[box_idx],
    )
    sort_order = np.argsort(box_keys)
    cell_keys = geo.cell_offset(*cells.T)
    start, stop = (
        np.searchsorted(box_keys[sort_order], cell_keys, side)
        for side in ("left", "right")
    )
    cell_idx, offset = _repeat_indices(stop - start)
    return cell_idx, box_idx[sort_order][start[cell_idx] + offset]


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
