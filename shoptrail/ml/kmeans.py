"""K-means with restarts, sharing each pass over the data across all restarts and values of k.

Spark ML fits one model at a time and has no restarts, so ten restarts for nine values of k would
scan the data about two thousand times. Here all ninety fits iterate together and drop out as they
converge, so the data is scanned once per iteration of the slowest fit.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, transform, xxhash64

from shoptrail.functions.vectors import squared_distance, vector_literal
from shoptrail.ml.lloyd import (
    ClusterTotals,
    assign_all,
    iterate_until_converged,
    pack_blocks,
)
from shoptrail.ml.seeding import select_initial_centres, sample_weighted_candidates
from shoptrail.sources import files
from shoptrail.sources.workspace import cached

# Centre shifts below this mean that the cluster assignments have not changed.
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters. A fit stops once its relative cost improvement is below ``tolerance``.

    Each of the ``seeding_passes`` samples ``max(oversampling, 2k)`` candidate centres.
    """

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = 42
    seeding_passes: int = 4
    oversampling: int = 100


def with_nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cluster``, the nearest centre's index (lowest on ties), and ``sq_distance``."""
    distances = transform(
        vector_literal(centres), lambda c: squared_distance("features", c)
    )
    nearest_index = array_position("_distances", array_min("_distances")) - 1
    return (
        vectors.withColumn("_distances", distances)
        .withColumns(
            {
                "cluster": nearest_index.cast("int"),
                "sq_distance": array_min("_distances"),
            }
        )
        .drop("_distances")
    )


@dataclass(frozen=True, eq=False)
class Clustering:
    """Fitted centres, ordered by descending cluster size, with their sizes and total cost."""

    centres: np.ndarray
    sizes: list[int]
    cost: float

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and its ``sq_distance`` to that centre."""
        return with_nearest_centre(vectors, self.centres)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing one."""
        record = {
            "centres": self.centres.tolist(),
            "sizes": self.sizes,
            "cost": self.cost,
        }
        files.write_json_record(spark, f"{path}/clustering.json", record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a saved model from a directory."""
        record = files.read_json_record(spark, f"{path}/clustering.json")
        if record is None:
            raise FileNotFoundError(f"There is no saved clustering at {path}")
        return cls(np.array(record["centres"]), record["sizes"], record["cost"])


def _to_blocks(vectors: DataFrame, key: str = "features") -> DataFrame:
    return pack_blocks(vectors.select("features", xxhash64(key).alias("tag")))


def _build_clustering(centres: np.ndarray, totals: ClusterTotals) -> Clustering:
    order = np.argsort(-totals.weights, kind="stable")
    sizes = [round(weight) for weight in totals.weights[order]]
    return Clustering(centres[order], sizes, float(totals.costs.sum()))


def fit_kmeans(
    vectors: DataFrame,
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
    key: str = "features",
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering of all rows for each k, or an empty dict for empty input.

    Initial centres are sampled by a hash of ``key``. If the vectors come from floating-point sums,
    whose last digits vary between runs, pass a unique id column to keep the fit reproducible.
    """
    k_values = sorted(set(k_values))
    with cached(_to_blocks(vectors, key)) as blocks:
        samples_per_pass = max(settings.oversampling, 2 * k_values[-1])
        candidates = sample_weighted_candidates(
            blocks, samples_per_pass, settings.seeding_passes, settings.seed
        )
        if not len(candidates):
            return {}
        initial_centres = select_initial_centres(
            candidates, k_values, settings.starts, settings.tolerance, settings.seed
        )
        results = iterate_until_converged(
            partial(assign_all, blocks),
            initial_centres,
            settings.max_iterations,
            settings.tolerance,
        )
        fits = [_build_clustering(centres, totals) for centres, totals in results]
    best_by_k: dict[int, Clustering] = {}
    for fit in sorted(
        fits, key=lambda fit: (len(fit.sizes), fit.sizes.count(0), fit.cost)
    ):
        best_by_k.setdefault(len(fit.sizes), fit)
    return best_by_k


def refine_centres(
    vectors: DataFrame, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run k-means from the given centres, preserving their order, until assignments stop changing.

    Returns the centres used for the final assignment step.
    """
    with cached(_to_blocks(vectors)) as blocks:
        for _ in range(max_iterations - 1):
            shifts = assign_all(blocks, [centres])[0].shifts()
            if np.abs(shifts).max() <= _CONVERGENCE_TOLERANCE:
                break
            centres = centres + shifts
    return centres


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the k whose cost is furthest below the line joining the cost curve's endpoints."""
    k_values = sorted(costs)
    line = np.interp(
        k_values, [k_values[0], k_values[-1]], [costs[k_values[0]], costs[k_values[-1]]]
    )
    return k_values[int(np.argmax(line - [costs[k] for k in k_values]))]
