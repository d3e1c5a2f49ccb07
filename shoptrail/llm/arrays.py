"""NumPy and Arrow helpers for flattened list arrays, hashing and binary record packing."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by its start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window that fits within one list, and the count per list."""
    counts = np.maximum(lengths - width + 1, 0)
    return concat_ranges(lengths_to_offsets(lengths)[:-1], counts), counts


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 31-bit keys."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into balanced slices of at most ``max_weight``, excluding each one's first row."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    total = int(cumulative[-1:].sum())
    starts, _ = find_runs(cumulative // (total // (total // max_weight + 1) + 1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = column.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an unaligned view of the uint64 at each byte offset except the last seven."""
    return np.ndarray((data.nbytes - 7,), "<u8", data, strides=(1,))


def pack_records(
    columns: Sequence[np.ndarray], widths: Sequence[int], lengths: np.ndarray
) -> pa.Array:
    """Pack each list of records into a binary value, with ``widths`` bytes per unsigned field."""
    records = np.empty((len(columns[0]), sum(widths)), np.uint8)
    for column, width, end in zip(columns, widths, accumulate(widths), strict=True):
        column_bytes = np.ascontiguousarray(column, "<i8").view(np.uint8)
        for i in range(width):
            records[:, end - width + i] = column_bytes[i::8]
    return to_binary_array(records, lengths_to_offsets(lengths) * sum(widths))


def unpack_records(column: pa.Array, widths: Sequence[int]) -> np.ndarray:
    """Unpack binary records into a 2D array with one row per field and one column per record."""
    data, _ = get_binary_buffers(column)
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    fields = np.empty((len(widths), len(data) // sum(widths)), np.uint64)
    for field, width, end in zip(fields, widths, accumulate(widths), strict=True):
        np.bitwise_and(
            uint64_view[end - width : len(data) : sum(widths)],
            256**width - 1,
            out=field,
        )
    return fields.view(np.int64)


def min_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers up to ``max_value``."""
    return max((max_value.bit_length() + 7) // 8, 1)
