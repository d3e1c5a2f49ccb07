"""Bit-packed and Elias-Fano encoded sequences with vectorized, in-place random access."""

from functools import cached_property

import numpy as np

from shoptrail.llm import arrays


class PackedIntegers:
    """Integers of up to 57 bits packed into 64-bit words. The first word stores the bit width."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.width = int(words[0])
        self._eight = arrays.sliding_uint64_view(words[1:])

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedIntegers":
        """Pack the lowest ``width`` bits of each value."""
        values = values.astype(np.uint64) & np.uint64(2**width - 1)
        bit_offsets = np.arange(len(values)) * width
        word_indices = (bit_offsets >> 6) + 1
        shifts = (bit_offsets & 63).view(np.uint64)
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        np.add.at(words, word_indices, values << shifts)
        np.add.at(words, word_indices + 1, (values >> 1) >> (63 - shifts))
        return cls(words)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        values = self._eight[bit_offsets >> 3].view(np.int64)
        values >>= bit_offsets & 7
        values &= 2**self.width - 1
        return values


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(max value / length) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: value i sets
    bit ``high + i``. The select indexes that locate the n-th one or zero are not persisted;
    they are built lazily on first use.
    """

    def __init__(self, low: PackedIntegers, high: np.ndarray):
        self.low = low
        self.high = high

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty sequence."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_bits = (values >> width) + np.arange(len(values))
        bits = np.zeros((set_bits[-1] // 64 + 2) * 64, bool)
        bits[set_bits] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        return cls(PackedIntegers.of(values, width), high)

    def _select(self, bit: bool) -> np.ndarray:
        """For each occurrence of ``bit``, return the number of opposite bits before it."""
        bits = np.unpackbits(self.high.view(np.uint8), bitorder="little").view(bool)
        positions = np.flatnonzero(bits if bit else ~bits)
        positions -= np.arange(len(positions))
        return positions

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._select(True)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(self._select(False), 0, 0)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._high_parts.take(positions) << self.low.width | self.low[positions]

    def successor(
        self, targets: np.ndarray, start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        """Return the first position in [start, end) with a value >= each target, else ``end``."""
        buckets = np.minimum(targets >> self.low.width, len(self._bucket_starts) - 2)
        positions = self._bucket_starts.take(buckets).clip(start, end)
        sizes = self._bucket_starts.take(buckets + 1).clip(start, end) - positions
        # Binary search the low bits. Ordering the largest buckets first keeps active searches a prefix.
        steps = np.frexp(sizes)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")[: np.count_nonzero(steps)]
        base = positions[order]
        remaining = sizes[order]
        target_low = targets[order] & (2**self.low.width - 1)
        for num_active in len(steps) - np.cumsum(np.bincount(steps))[:-1]:
            half = remaining[:num_active] >> 1
            is_below = self.low[base[:num_active] + half] < target_low[:num_active]
            base[:num_active] += is_below * (remaining[:num_active] - half)
            remaining = half
        positions[order] = base
        return positions
