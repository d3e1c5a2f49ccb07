"""Lloyd's algorithm for multiple sets of centres, with one pass over the points per iteration."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.sources.workspace import ship_library

# Distances within this relative tolerance differ only by rounding error and count as a tie.
_TIE_TOLERANCE = 1e-13

# Sized so that a block and its working arrays fit in the CPU cache.
_BLOCK_ROWS = 2_000

# Up to this many tasks, collecting partial totals is faster than aggregating them in a shuffle.
_FEW_TASKS = 3


class ClusterTotals(NamedTuple):
    """Per-cluster sums of point weights, squared distances and offsets from the centre."""

    weights: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray

    def shifts(self) -> np.ndarray:
        """Return the vector from each centre to its cluster mean, or zero for an empty cluster."""
        return self.offsets / np.where(self.weights > 0, self.weights, 1)[:, None]

    def saving(self) -> float:
        """Return the cost reduction from moving each centre to its cluster mean."""
        return float((self.shifts() * self.offsets).sum())


def nearest_centres(
    points: np.ndarray, candidates: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each point's nearest centre index per set of centres. Ties go to the lowest index."""
    # Shift the origin to the median centre to preserve precision for data far from zero.
    origin = np.median(np.vstack(candidates), axis=0)
    shifted_points = points - origin
    half_sq_norms = np.einsum("ij,ij->i", shifted_points, shifted_points) / 2
    for centres in candidates:
        shifted_centres = centres - origin
        scores = (
            np.einsum("ij,ij->i", shifted_centres, shifted_centres)[:, None] / 2
            - shifted_centres @ shifted_points.T
        )
        min_scores = scores.min(axis=0)
        yield (
            scores <= min_scores + _TIE_TOLERANCE * (half_sq_norms + np.abs(min_scores))
        ).argmax(axis=0)


def _compute_block_totals(
    block: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Assign a block of (weight, *features) rows and return one row of totals per centre."""
    weights, points = block[:, 0], block[:, 1:]
    totals = []
    for centres, labels in zip(
        candidates, nearest_centres(points, candidates), strict=True
    ):
        offsets = points - centres[labels]
        membership = (labels == np.arange(len(centres))[:, None]) * weights
        costs = membership @ np.einsum("ij,ij->i", offsets, offsets)
        totals.append(
            np.column_stack([membership.sum(axis=1), costs, membership @ offsets])
        )
    return np.vstack(totals)


def _split_totals_by_candidate(
    totals: np.ndarray, candidates: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    end_indices = np.cumsum([len(centres) for centres in candidates])
    chunks = np.split(totals.reshape(end_indices[-1], -1), end_indices[:-1])
    return [ClusterTotals(chunk[:, 0], chunk[:, 1], chunk[:, 2:]) for chunk in chunks]


def assign_block(
    block: np.ndarray, candidates: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Assign each point of a block to its nearest centre, separately for each set of centres."""
    return _split_totals_by_candidate(
        _compute_block_totals(block, candidates), candidates
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            points = batch.slice(start, _BLOCK_ROWS)
            features = (
                pc.list_flatten(points["features"]).to_numpy().reshape(len(points), -1)
            )
            block = np.column_stack([np.ones(len(points)), features])
            tags = points["tag"].to_numpy()
            yield pa.record_batch(
                {"block": [block.tobytes()], "tags": [tags.tobytes()]}
            )


def pack_blocks(points: DataFrame) -> DataFrame:
    """Pack (features, tag) rows into binary blocks that each pass can read without conversion."""
    ship_library(points.sparkSession)
    return points.mapInArrow(_pack_batches, "block binary, tags binary")


def _compute_partition_totals(
    candidates: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_count = candidates[0].shape[1]
    totals = np.zeros((sum(map(len, candidates)), feature_count + 2))
    for batch in batches:
        for packed in batch["block"]:
            block = np.frombuffer(packed.as_buffer()).reshape(-1, feature_count + 1)
            totals += _compute_block_totals(block, candidates)
    yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})


def assign_all(
    blocks: DataFrame, candidates: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Compute the ``assign_block`` totals across all packed blocks in one Spark job.

    Each task emits a fixed number of cells: centres * (features + 2).
    """
    cells = blocks.mapInArrow(
        partial(_compute_partition_totals, candidates), "cell bigint, value double"
    )
    if blocks.rdd.getNumPartitions() > _FEW_TASKS:
        cells = cells.groupBy("cell").sum("value")
    indices, values = (column.to_numpy() for column in cells.toArrow().columns)
    return _split_totals_by_candidate(np.bincount(indices, values), candidates)


def iterate_until_converged(
    assign: Callable[[Sequence[np.ndarray]], list[ClusterTotals]],
    active_candidates: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> Iterator[tuple[np.ndarray, ClusterTotals]]:
    """Update all sets of centres together, yielding each with its totals once it converges.

    Every set is updated at least once. It stops when another update would reduce its cost by a
    fraction of at most ``tolerance``, or after ``max_iterations``.
    """
    for iteration in range(max_iterations + 1):
        if not active_candidates:
            return
        results = zip(active_candidates, assign(active_candidates), strict=True)
        active_candidates = []
        for centres, totals in results:
            converged = (
                iteration > 0 and totals.saving() <= tolerance * totals.costs.sum()
            )
            if converged or iteration == max_iterations:
                yield centres, totals
            else:
                active_candidates.append(centres + totals.shifts())
