"""Smoothing, quantisation and shard routing for the n-gram model.

N-grams are partitioned by their first word, so a context is co-located with all its
continuations. To avoid skew, a heavy context (one too frequent for a single shard) is further
partitioned by the next word. Its global totals are precomputed and available to every shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd

from shoptrail.llm import arrays
from shoptrail.llm.elias_fano import PackedIntegers
from shoptrail.llm.ngram_trie import Level, Trie
from shoptrail.llm.vocabulary import Unigrams

# Base-10 exponent of the smallest representable probability.
_MIN_EXPONENT = -16


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting (Ney, Essen and Kneser, 1994), quantised to ``bits``.

    P(w | h) = max(c(hw) - discount, 0) / c(h) + discount * followers(h) / c(h) * P(w | shorter h).
    Each node stores the first term (the discounted probability). Context nodes also store the
    coefficient of the second term (the backoff weight).
    """

    order: int = 3
    discount: float = 0.75
    bits: int = 11

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount < 1 or not 4 <= self.bits <= 20:
            raise ValueError(
                "Needs an order from 1, a discount between 0 and 1, and 4 to 20 bits"
            )

    def level_bits(self) -> list[int]:
        """Return the bit width of each level's values. The last level has no backoff weights."""
        return [2 * self.bits] * (self.order - 1) + [self.bits]

    def quantise(self, probabilities: np.ndarray) -> np.ndarray:
        """Round probabilities to the nearest log-spaced value and return its 1-based code."""
        steps = np.clip(np.log10(probabilities) / _MIN_EXPONENT, 0, 1) * (
            2**self.bits - 2
        )
        return np.rint(steps).astype(np.int64) + 1

    def codebook(self, absent: float) -> np.ndarray:
        """Return the code-to-probability lookup table, with code 0 mapped to ``absent``."""
        return np.insert(np.logspace(0, _MIN_EXPONENT, 2**self.bits - 1), 0, absent)


class HeavyContexts(NamedTuple):
    """Hashes, global counts and node values for the heavy contexts of one length."""

    hashes: pd.Index
    counts: np.ndarray
    values: np.ndarray

    def overwrite(
        self, hashes: np.ndarray, local_values: np.ndarray, global_values: np.ndarray
    ) -> None:
        """Replace heavy contexts' shard-local counts or values with the global ones, in place."""
        context_ids = self.hashes.get_indexer(hashes)
        heavy_indices = np.flatnonzero(context_ids >= 0)
        local_values[heavy_indices] = global_values[context_ids[heavy_indices]]


def extend(hashes: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one word. The empty context hashes to 0."""
    return arrays.mix64((hashes + words).view(np.uint64) + arrays.GOLDEN_GAMMA).view(
        np.int64
    )


@dataclass(frozen=True)
class ShardedModel:
    """The model metadata a task needs to route n-grams and to build or query a shard."""

    folder: str
    count: int
    smoothing: Smoothing
    unigrams: Unigrams
    heavy: tuple[HeavyContexts, ...] = ()

    def uri(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/{shard}.arrow"

    def grams(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one column per token, holding the n-gram that starts at the previous position.

        The end token also serves as the start token and pads the last n-grams of each text.
        """
        ends = np.cumsum(lengths)
        ngrams = np.stack(
            [np.roll(token_ids, 1 - depth) for depth in range(self.smoothing.order)]
        )
        for depth in range(2, self.smoothing.order):
            padding = np.minimum(lengths, depth - 1)
            ngrams[depth, arrays.concat_ranges(ends - padding, padding)] = (
                self.unigrams.end_id
            )
        return ngrams

    def route(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard id, based on the hash of its shortest non-heavy prefix."""
        hashes = extend(0, ngrams[0])
        pending = np.arange(len(hashes))
        for heavy, words in zip(self.heavy, ngrams[1:], strict=True):
            pending = pending[heavy.hashes.get_indexer(hashes[pending]) >= 0]
            hashes[pending] = extend(hashes[pending], words[pending])
        return (hashes & 0x7FFFFFFF) * self.count >> 31

    def values(
        self,
        counts: np.ndarray,
        parent_counts: np.ndarray | None,
        followers: np.ndarray | None,
    ) -> np.ndarray:
        """Pack each node's quantised probability and, given follower counts, its backoff weight."""
        discount = self.smoothing.discount
        probs = (
            self.unigrams.probability(counts)
            if parent_counts is None
            else (counts - discount) / parent_counts
        )
        values = self.smoothing.quantise(probs)
        if followers is not None:
            values |= (
                self.smoothing.quantise(discount * followers / counts)
                << self.smoothing.bits
            )
        return values

    def _nodes(
        self, ngrams: np.ndarray, ngram_counts: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the parents, words and counts of each level's nodes, in sorted order."""
        radix, nodes = self.unigrams.unknown_id + 1, 0
        for words in ngrams:
            keys, nodes = np.unique(nodes * radix + words, return_inverse=True)
            yield [
                *np.divmod(keys, radix),
                np.bincount(nodes, ngram_counts).astype(np.int64),
            ]

    def build(self, ngrams: np.ndarray, ngram_counts: np.ndarray) -> Trie:
        """Build a shard's trie from its n-grams and their occurrence counts."""
        nodes = list(self._nodes(ngrams, ngram_counts))
        levels = []
        hashes = np.zeros(1, np.int64)
        prev_counts = None
        for depth, bits in enumerate(self.smoothing.level_bits()):
            parents, words, counts = nodes[depth]
            num_children = np.bincount(parents, minlength=len(hashes))
            parent_counts = prev_counts[parents] if depth else None
            if depth < len(self.heavy):
                heavy = self.heavy[depth]
                hashes = extend(hashes[parents], words)
                heavy.overwrite(hashes, counts, heavy.counts)
                values = self.values(
                    counts, parent_counts, np.bincount(nodes[depth + 1][0])
                )
                heavy.overwrite(hashes, values, heavy.values)
            else:
                values = self.values(counts, parent_counts, None)
            levels.append(
                Level.of(num_children, words, PackedIntegers.of(values, bits))
            )
            prev_counts = counts
        return Trie(levels)

    def look_up(self, trie: Trie, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the values of each n-gram's prefixes.

        A heavy prefix may be missing from the n-gram's shard; its global value is used instead.
        """
        values = list(trie.walk(ngrams))
        for depth, heavy in enumerate(self.heavy):
            missing = np.flatnonzero(values[depth] == 0)
            fallback = np.zeros_like(missing)
            heavy.overwrite(
                reduce(extend, ngrams[: depth + 1, missing], 0), fallback, heavy.values
            )
            values[depth][missing] = fallback
        return values

    def log_probabilities(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each text's log10 probability from its n-gram values, given in token order."""
        bits = self.smoothing.bits
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        prob_table = self.smoothing.codebook(absent=0)
        backoff_table = self.smoothing.codebook(absent=1)
        unigram_table = self.smoothing.codebook(absent=self.unigrams.probability(0))
        probabilities = unigram_table[np.roll(values[0], -1) & (2**bits - 1)]
        for depth in range(1, self.smoothing.order):
            discounted = np.roll(prob_table[values[depth] & (2**bits - 1)], depth - 1)
            backoff = np.roll(backoff_table[values[depth - 1] >> bits], depth - 1)
            # The first tokens of a text have no context of this length.
            no_context = arrays.concat_ranges(starts, np.minimum(lengths, depth - 1))
            discounted[no_context], backoff[no_context] = 0, 1
            probabilities = discounted + backoff * probabilities
        return np.add.reduceat(np.log10(probabilities), starts)
