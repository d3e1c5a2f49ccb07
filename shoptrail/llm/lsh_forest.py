"""An LSH forest over MinHash signatures, implemented by sorting.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). In
each tree, a set's path is a sequence of MinHash labels. Sorting the paths makes the sets with the
longest common prefixes adjacent. Sets that share the first ``min_depth`` labels form a region (an
LSH bucket). An oversized region is split on longer prefixes until each group fits in a leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns, coalesce_batches, map_partitions
from shoptrail.llm.shingles import ShingleSets

# Number of sorted entries processed per block.
_BLOCK_ROWS = 200_000


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters and candidate pair generation.

    Two sets with Jaccard similarity s share no region with probability
    (1 - s ** min_depth) ** trees. With the defaults, that is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 6

    def __post_init__(self) -> None:
        if min(self.trees, self.min_depth, self.leaf_size - 1) < 1:
            raise ValueError(
                "A forest needs a tree, a level, and leaves of at least two sets"
            )
        if not 0 <= self.max_depth - self.min_depth <= 7:
            raise ValueError("max_depth must lie between min_depth and min_depth + 7")

    def paths(self, shingle_sets: ShingleSets) -> pa.Array:
        """Return each set's packed paths: per tree, a region hash and one byte per deeper label."""
        non_empty = shingle_sets.sizes > 0
        starts = arrays.lengths_to_offsets(shingle_sets.sizes)[:-1][non_empty]
        hashes = shingle_sets.hashes.astype(np.uint32)
        seeds = (
            np.arange(1, self.max_depth * self.trees + 1, dtype=np.uint64)
            * arrays.GOLDEN_GAMMA
        )
        minhashes = np.empty((len(seeds), len(starts)), np.uint64)
        for row, multiplier in enumerate(arrays.mix64(seeds).astype(np.uint32) | 1):
            minhashes[row] = np.minimum.reduceat(hashes * multiplier, starts)
        levels = minhashes.reshape(self.max_depth, self.trees, len(starts))
        regions = seeds[: self.trees, None]
        branches = np.zeros_like(levels[0])
        for level in levels[: self.min_depth]:
            regions = arrays.mix64(regions + level)
        for level in levels[self.min_depth :]:
            branches = (branches << 8) | (level & 0xFF)
        packed = np.stack([regions.T, branches.T], axis=-1).ravel()
        return arrays.to_binary_array(
            packed, 16 * self.trees * arrays.lengths_to_offsets(non_empty)
        )

    def neighbours(self, sets_df: DataFrame, percent: int) -> DataFrame:
        """Sort the paths of (node, size, paths) rows and pair each with its nearest predecessors.

        Returns (region, node, crowded, partners) for each entry that has candidates or is marked
        ``crowded``. ``partners`` lists (partner, depth) for earlier entries in the same leaf and
        the immediately preceding entry, if their set sizes allow a similarity of ``percent``. A
        region that is not ``crowded`` is a single leaf, so none of its pairs are missed. Range
        partitioning spreads even the largest region across tasks.
        """
        sort_cols = "region", "branch", "size", "node"
        entries_df = map_partitions(
            sets_df.select("node", "size", "paths"),
            lambda batches: map(self._unpack, batches),
            "region bigint, branch bigint, size bigint, node bigint",
        )

        def generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in coalesce_batches(batches, _BLOCK_ROWS):
                yield self._pair(
                    percent, *(block[name].to_numpy() for name in sort_cols)
                )

        return map_partitions(
            entries_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            generate_candidates,
            "region bigint, node bigint, crowded boolean, "
            "partners array<struct<partner: bigint, depth: int>>",
        )

    def _unpack(self, batch: pa.RecordBatch) -> Columns:
        regions, branches = arrays.unpack_records(batch["paths"], [8, 8])
        node_columns = {
            name: np.repeat(batch[name], self.trees) for name in ("node", "size")
        }
        return {"region": regions, "branch": branches, **node_columns}

    def _common_depths(self, regions: np.ndarray, branches: np.ndarray) -> np.ndarray:
        """Return common prefix lengths; row k compares each entry with the one at lag k + 1."""
        depths = np.zeros((self.leaf_size, len(regions)), np.int8)
        diff_bits = branches[1:] ^ branches[:-1]
        extra_depth = sum(
            diff_bits >> 8 * i == 0 for i in range(self.max_depth - self.min_depth)
        )
        depths[0, 1:] = np.where(
            regions[1:] == regions[:-1], self.min_depth + extra_depth, 0
        )
        for lag in range(1, self.leaf_size):
            depths[lag, 1:] = np.minimum(depths[0, 1:], depths[lag - 1, :-1])
        return depths

    def _pair(
        self,
        percent: int,
        regions: np.ndarray,
        branches: np.ndarray,
        sizes: np.ndarray,
        nodes: np.ndarray,
    ) -> Columns:
        depths = self._common_depths(regions, branches)
        # Length of each entry's longest prefix that is shared by more than ``leaf_size`` entries.
        overflow_depth = depths[-1].copy()
        for lead in range(1, self.leaf_size + 1):
            overflow_depth[:-lead] = np.maximum(
                overflow_depth[:-lead], depths[-1, lead:]
            )
        is_candidate = depths > overflow_depth
        is_candidate[0] = depths[0] > 0
        rows, lags = np.nonzero(is_candidate.T)
        size_a = sizes[rows]
        size_b = sizes[rows - lags - 1]
        size_mask = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(
            size_a, size_b
        )
        rows, lags = rows[size_mask], lags[size_mask]
        # The first and last regions may continue in another block, so mark them as crowded too.
        is_crowded = (
            (overflow_depth > 0) | (regions == regions[0]) | (regions == regions[-1])
        )
        counts = np.bincount(rows, minlength=len(nodes))
        output_mask = is_crowded | (counts > 0)
        partners = pa.StructArray.from_arrays(
            [nodes[rows - lags - 1], depths[lags, rows]], ["partner", "depth"]
        )
        return {
            "region": regions[output_mask],
            "node": nodes[output_mask],
            "crowded": is_crowded[output_mask],
            "partners": arrays.to_list_array(partners, counts[output_mask]),
        }
