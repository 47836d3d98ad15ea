"""NumPy views of Arrow strings. A *ragged* array is stored as flat values plus row ``offsets``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of an array of non-null strings."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_ragged_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_ragged_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row of a ragged array with ``ufunc`` (e.g. sum or max); empty rows return 0."""
    has_values = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][has_values])
    result = np.zeros(len(has_values), reduced.dtype)
    result[has_values] = reduced
    return result


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, processing it in 8-byte blocks."""
    data, offsets = to_ragged_bytes(strings)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets((lengths + 7) // 8)
    row_indices = offsets_to_row_indices(block_offsets)
    byte_offsets = 8 * (np.arange(len(row_indices)) - block_offsets[row_indices])
    sliding_blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    blocks = sliding_blocks[offsets[row_indices] + byte_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[row_indices] - byte_offsets, 8)]
    block_hashes = mix64(blocks + (byte_offsets + 1).astype(np.uint64) * GOLDEN_GAMMA)
    return mix64(
        reduce_rows(np.add, block_hashes, block_offsets) + lengths.astype(np.uint64)
    )
