"""Word shingle sets and Jaccard similarity."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, octet_length, pmod, xxhash64

from shoptrail.llm import arrays
from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    iter_text_chunks,
    rebatch_by_key,
    sanitized_text,
)
from shoptrail.llm.tables import broadcast_if_small
from shoptrail.llm.words import Words

# Approximate size of a block of texts. Texts are compared two blocks at a time.
_BLOCK_BYTES = 8 * 2**20


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of a batch of texts, and the set size for each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts are padded to one."""
        words = Words.of(pc.ascii_lower(texts))
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(padded_lengths)[:-1], words.counts
            )
        ] = words.hashes()
        starts, counts = arrays.window_starts(padded_lengths, width)
        hashes = arrays.window_hashes(padded, width)[starts]
        for shingles in cls(hashes, counts).each():
            shingles.sort()
        distinct_mask = arrays.run_start_mask(hashes, arrays.parent_indices(counts))
        return cls(hashes[distinct_mask], arrays.list_sums(distinct_mask, counts))

    def each(self) -> list[np.ndarray]:
        """Return a view of each text's shingle hashes."""
        offsets = arrays.lengths_to_offsets(self.sizes).tolist()
        return [self.hashes[start:end] for start, end in pairwise(offsets)]

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per set. Equal sets have equal fingerprints."""
        hash_sums = [
            arrays.list_sums(hashes.view(np.int64), self.sizes)
            for hashes in (self.hashes, arrays.mix64(self.hashes))
        ]
        return arrays.to_binary_array(
            np.column_stack(hash_sums), 16 * np.arange(len(self.sizes) + 1)
        )


def _verify_tile_pairs(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile"):
        shingles_by_node = {}
        edges = {"node": [], "partner": []}
        for chunk in iter_text_chunks([batch]):
            shingle_sets = ShingleSets.of(chunk["text"], width).each()
            shingles_by_node.update(
                zip(chunk["node"].to_pylist(), shingle_sets, strict=True)
            )
        for node, partners in zip(
            batch["node"].to_pylist(), batch["partners"], strict=True
        ):
            for partner in partners.as_py():
                left = shingles_by_node[node]
                right = shingles_by_node[partner]
                intersection_size = np.intersect1d(left, right, assume_unique=True).size
                if 100 * intersection_size >= percent * (
                    left.size + right.size - intersection_size
                ):
                    edges["node"].append(node)
                    edges["partner"].append(partner)
        yield edges


def _assign_tiles(pairs: DataFrame, num_blocks: int) -> DataFrame:
    """Return (tile, node, partners) for both endpoints of each pair. A tile is two node blocks."""
    row, column = (
        pmod(xxhash64(endpoint), num_blocks) for endpoint in ("node", "partner")
    )
    tiled = pairs.select((row * num_blocks + column).alias("tile"), "node", "partner")
    return (
        tiled.union(tiled.select("tile", "partner", lit(None)))
        .groupBy("tile", "node")
        .agg(collect_list("partner").alias("partners"))
    )


def filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets have a Jaccard similarity of at least ``percent``.

    ``pairs`` is a materialised (node, partner) table, and ``texts`` has columns (node, text).
    A text is shuffled and shingled once per tile, however many of the tile's pairs it belongs to.
    """
    nodes = pairs.select("node").union(pairs.select("partner")).distinct()
    node_texts = texts.select("node", sanitized_text()).join(
        broadcast_if_small(nodes), "node", "left_semi"
    )
    total_bytes = node_texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Near-duplicates compress so well that shuffle size is a poor estimate of processing cost.
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (4 * _BLOCK_BYTES),
    )
    num_blocks = max(total_bytes // _BLOCK_BYTES, math.isqrt(4 * num_partitions)) + 1
    tiled_texts = _assign_tiles(pairs, num_blocks).join(node_texts, "node")
    return map_partitions(
        tiled_texts.repartition(num_partitions, "tile").sortWithinPartitions("tile"),
        partial(_verify_tile_pairs, width, percent),
        "node bigint, partner bigint",
    )
