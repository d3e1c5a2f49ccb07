"""Split batches of texts into flat arrays of words or code points."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm import arrays

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = r"\x20\x09-\x0D"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened words of a batch of texts, in order, with the word count of each text."""

    strings: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        strings = parts.flatten()
        counts = parts.value_lengths().to_numpy().astype(np.int64)
        non_empty = pc.binary_length(strings).to_numpy() > 0
        if non_empty.all():
            return cls(strings, counts)
        return cls(strings.filter(non_empty), arrays.list_sums(non_empty, counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        data, offsets = arrays.get_binary_buffers(self.strings)
        uint64_view = arrays.sliding_uint64_view(
            np.concatenate([data, np.zeros(8, np.uint8)])
        )

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return arrays.mix64(block + remaining.view(np.uint64) * arrays.GOLDEN_GAMMA)

        starts, lengths = offsets[:-1], np.diff(offsets)
        hashes = hash_blocks(starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra)
        block_offsets = 8 * arrays.concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and each text's length. The input must not contain nulls."""
    joined = str(arrays.get_binary_buffers(texts)[0].data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
