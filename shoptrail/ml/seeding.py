"""Centre initialization for k-means, sampling from all points with k-means||.

See Bahmani et al., "Scalable K-Means++" (2012). Each of a few passes samples candidate centres
with probability proportional to their squared distance from earlier candidates, so outlier users
are found regardless of dataset size. A final pass weights each candidate by the number of points
nearest to it. All restarts and values of k share these passes; each reduces the candidates to k.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shoptrail.ml.lloyd import (
    ClusterTotals,
    assign_all,
    assign_block,
    iterate_until_converged,
    nearest_centres,
)

_REFINEMENT_ITERATIONS = 20


def _sample_by_distance(
    chosen: np.ndarray | None,
    lanes: int,
    salt: np.uint64,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's point with the smallest sampling key in each hash bucket (lane).

    A point's tag determines its bucket and an exponentially distributed key whose rate is its
    squared distance to the nearest chosen centre. Its selection probability is therefore
    proportional to that squared distance, regardless of partitioning.
    """
    min_keys = np.full(lanes, np.inf)
    samples = [None] * lanes
    for batch in batches:
        for block, tags in zip(batch["block"], batch["tags"], strict=True):
            hashes = hash_array(np.frombuffer(tags.as_buffer(), np.uint64) ^ salt)
            points = np.frombuffer(block.as_buffer()).reshape(len(hashes), -1)[:, 1:]
            buckets = hashes % lanes
            keys = -np.log(((hashes >> 12) + 0.5) / 2**52)
            if chosen is not None:
                sq_dists = (
                    (points - chosen[next(nearest_centres(points, [chosen]))]) ** 2
                ).sum(axis=1)
                keys = np.divide(
                    keys, sq_dists, out=np.full_like(keys, np.inf), where=sq_dists > 0
                )
            np.minimum.at(min_keys, buckets, keys)
            for row in np.flatnonzero(keys == min_keys[buckets]):
                samples[buckets[row]] = points[row]
    features = pa.array(samples, pa.list_(pa.float64()))
    sample_batch = pa.record_batch(
        {"lane": np.arange(lanes), "time": min_keys, "features": features}
    )
    yield sample_batch.filter(min_keys < np.inf)


def sample_weighted_candidates(
    blocks: DataFrame, per_pass: int, passes: int, seed: int
) -> np.ndarray:
    """Sample candidate centres and return a (count, *mean) row for the points nearest to each."""
    chosen = None
    for salt in np.random.SeedSequence(seed).generate_state(passes, np.uint64):
        partition_samples = blocks.mapInArrow(
            partial(_sample_by_distance, chosen, per_pass, salt),
            "lane bigint, time double, features array<double>",
        )
        samples = partition_samples.groupBy("lane").agg(
            F.min(struct("time", "features"))["features"]
        )
        if not (new_centres := [features for _, features in samples.collect()]):
            break
        chosen = np.unique(
            new_centres if chosen is None else [*chosen, *new_centres], axis=0
        )
    if chosen is None:
        return np.empty((0, 1))
    (totals,) = assign_all(blocks, [chosen])
    return np.column_stack([totals.weights, chosen + totals.shifts()])


def _greedy_kmeans_plus_plus(
    block: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k centres with greedy k-means++, each the best of a few distance-weighted samples."""
    weights, points = block[:, 0], block[:, 1:]
    trial_count = 2 + int(math.log(k))
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    sq_dists = ((points - points[centre_indices[0]]) ** 2).sum(axis=1)
    while len(centre_indices) < k:
        sampling_weights = weights * sq_dists if sq_dists.any() else weights
        trial_indices = rng.choice(
            len(points), size=trial_count, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_dists = np.minimum(
            sq_dists, ((points - points[trial_indices, None]) ** 2).sum(axis=2)
        )
        best_trial = (trial_sq_dists @ weights).argmin()
        centre_indices.append(trial_indices[best_trial])
        sq_dists = trial_sq_dists[best_trial]
    return points[centre_indices]


def _ward_merge(centres: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Merge the pair of clusters with the lowest Ward linkage cost until k remain."""
    # Give empty clusters a tiny weight so they merge first without shifting other centres.
    centres = centres.copy()
    weights = np.maximum(weights, 1e-12)
    while len(centres) > k:
        sq_dists = ((centres[:, None] - centres) ** 2).sum(axis=2)
        costs = sq_dists * np.outer(weights, weights) / np.add.outer(weights, weights)
        np.fill_diagonal(costs, np.inf)
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        weights[target] += weights[source]
        centres[target] += (
            (centres[source] - centres[target]) * weights[source] / weights[target]
        )
        centres = np.delete(centres, source, axis=0)
        weights = np.delete(weights, source)
    return centres


def select_initial_centres(
    block: np.ndarray,
    k_values: Iterable[int],
    restarts: int,
    tolerance: float,
    seed: int,
) -> list[np.ndarray]:
    """Reduce weighted candidates to k centres for each k and restart, and deduplicate the results.

    On heavy-tailed data, standard initialization finds a good optimum only about 25% of the time.
    Restart n therefore seeds n extra centres and merges the lowest-cost pairs, which rarely fails
    to find one.
    """

    def refine_centres(
        candidates: list[np.ndarray],
    ) -> Iterator[tuple[np.ndarray, ClusterTotals]]:
        return iterate_until_converged(
            partial(assign_block, block), candidates, _REFINEMENT_ITERATIONS, tolerance
        )

    unique_centres = {}
    for k in k_values:
        oversampled = [
            _greedy_kmeans_plus_plus(
                block, k + restart, np.random.default_rng([seed, k, restart])
            )
            for restart in range(restarts)
        ]
        merged = [
            _ward_merge(centres, totals.weights, k)
            for centres, totals in refine_centres(oversampled)
        ]
        for centres, _ in refine_centres(merged):
            unique_centres.setdefault(
                tuple(sorted(map(tuple, centres.round(12)))), centres
            )
    return list(unique_centres.values())
