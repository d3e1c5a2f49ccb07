"""Stratified splits of exact size, without sorting or shuffling the rows.

Each row's sort key (``draw``) is a seeded hash of its id, and a split is a key range within a
class. A histogram locates the narrow hash bucket containing each boundary, and only those buckets
are ranked. Rows are then assigned by comparison with constants, so the result is deterministic
across runs, input partitionings and task retries.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import flag
from shoptrail.operators.ordering import OrderedGroups, preceding_sum
from shoptrail.operators.skew import HotKeys
from shoptrail.sources.tables import create_local_table

SEED = 42
TEST_SHARE = Fraction(1, 5)

# The histogram has at most 2**8 buckets for each of the two classes.
_BUCKET_BITS = 8


@dataclass(frozen=True)
class ClassBalance:
    """Total and test row counts per class."""

    rows: Mapping[int, int]
    test_rows: Mapping[int, int]

    @classmethod
    def holding_out(
        cls, class_counts: Mapping[int, int], test_share: Fraction = TEST_SHARE
    ) -> "ClassBalance":
        """Allocate the test share, rounded up, by largest remainder. Ties go to the lower label."""
        total = sum(class_counts.values())
        test_size = math.ceil(total * test_share)
        test_counts = {
            label: test_size * size // total for label, size in class_counts.items()
        }
        by_remainder = sorted(
            class_counts,
            key=lambda label: (-(test_size * class_counts[label] % total), label),
        )
        for label in by_remainder[: test_size - sum(test_counts.values())]:
            test_counts[label] += 1
        return cls(class_counts, test_counts)

    @property
    def train_rows(self) -> dict[int, int]:
        """The number of training rows per class."""
        return {
            label: size - self.test_rows[label] for label, size in self.rows.items()
        }

    @property
    def weights(self) -> dict[int, float]:
        """Balanced class weights, giving each class in the training set the same total weight."""
        train_counts = {label: size for label, size in self.train_rows.items() if size}
        return {
            label: sum(train_counts.values()) / (len(train_counts) * size)
            for label, size in train_counts.items()
        }

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with its size, share, training row count and weight."""
        total = sum(self.rows.values())
        rows = [
            (label, size, size / total, self.train_rows[label], self.weights.get(label))
            for label, size in sorted(self.rows.items())
        ]
        schema = "converted int, sessions bigint, share double, train_rows bigint, weight double"
        return create_local_table(spark, rows, schema)


def _validated_binary_label() -> Column:
    """Return the label column, validated as 0 or 1 to bound the size of per-class collects."""
    label = col("converted")
    invalid_label_error = raise_error("Every row needs the label 0 or 1")
    return (
        when(label.isin(0, 1), label).otherwise(invalid_label_error).alias("converted")
    )


def compute_class_balance(
    examples: DataFrame, test_share: Fraction = TEST_SHARE
) -> ClassBalance:
    """Count rows per binary label and compute each class's test set size."""
    class_counts = dict(examples.groupBy(_validated_binary_label()).count().collect())
    return ClassBalance.holding_out(class_counts, test_share)


class _StratifiedOrder:
    """A pseudo-random ordering of a materialized table's rows within each class."""

    def __init__(self, table: DataFrame, id_column: str, seed: int):
        self._spark = table.sparkSession
        id_hash = xxhash64(lit(seed), id_column)
        self._draw = struct(
            id_hash.alias("hash"), col(id_column).cast("string").alias("id")
        )
        bucket = shiftright(id_hash, 64 - _BUCKET_BITS)
        self._rows = table.select(
            _validated_binary_label(), bucket.alias("bucket"), self._draw.alias("draw")
        )
        self._histograms = defaultdict(dict)
        bucket_counts = self._rows.groupBy("converted", "bucket").count()
        for label, bucket_id, size in sorted(bucket_counts.collect()):
            self._histograms[label][bucket_id] = size

    def class_rows(self) -> dict[int, int]:
        """The size of both classes, each of which must have at least two rows."""
        counts = {label: sum(self._histograms[label].values()) for label in (0, 1)}
        if min(counts.values()) < 2:
            raise ValueError(
                f"Each class needs at least two rows; class 0 has {counts[0]} and class 1 {counts[1]}"
            )
        return counts

    def part(self, boundary_ranks: Mapping[int, Sequence[int]]) -> Column:
        """Return a row's 0-based split index, given per-class end ranks of all but the last split."""
        boundaries = []
        for label, ranks in boundary_ranks.items():
            buckets = list(self._histograms[label])
            bucket_offsets = list(
                accumulate(self._histograms[label].values(), initial=0)
            )
            for rank in set(ranks) - {0}:
                index = bisect_left(bucket_offsets, rank) - 1
                boundaries.append(
                    (label, buckets[index], rank - bucket_offsets[index], rank)
                )
        boundary_keys = self._draws_at(boundaries)

        split_index = lit(0)
        for label, ranks in boundary_ranks.items():
            for rank in ranks:
                is_past_boundary = (
                    self._draw > boundary_keys[label, rank] if rank else lit(True)
                )
                split_index += flag((col("converted") == label) & is_past_boundary)
        return split_index

    def _draws_at(
        self, boundaries: list[tuple[int, int, int, int]]
    ) -> dict[tuple[int, int], Column]:
        """Look up the sort key at each (label, rank), given its bucket and position within it."""
        boundaries_df = create_local_table(
            self._spark,
            boundaries,
            "converted int, bucket bigint, place bigint, rank bigint",
        )
        bucket_rows = self._rows.join(broadcast(boundaries_df), ["converted", "bucket"])
        max_bucket_size = max(
            max(histogram.values()) for histogram in self._histograms.values()
        )
        hot_keys = HotKeys.find(
            bucket_rows, "converted", "rank", at_most=max_bucket_size
        )
        boundary_rows = (
            OrderedGroups.of(bucket_rows, hot_keys, ["draw"])
            .look_back("lower_draws", preceding_sum(lit(1)))
            .rows()
            .where("lower_draws + 1 = place")
            .select("converted", "rank", "draw.*")
        )
        return {
            (label, rank): struct(
                lit(id_hash).cast("bigint").alias("hash"), lit(row_id).alias("id")
            )
            for label, rank, id_hash, row_id in boundary_rows.collect()
        }


def stratified_split(
    table: DataFrame,
    id_column: str = "session_id",
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, ClassBalance]:
    """Add a ``split`` column of 'train' or 'test', stratified by ``converted``.

    The table is read more than once, so it should be materialized. Its ids must be unique.
    """
    ordering = _StratifiedOrder(table, id_column, seed)
    balance = ClassBalance.holding_out(ordering.class_rows(), test_share)
    split_index = ordering.part(
        {label: [size] for label, size in balance.test_rows.items()}
    )
    return (
        table.withColumn("split", when(split_index == 0, "test").otherwise("train")),
        balance,
    )


def stratified_folds(
    table: DataFrame, folds: int, id_column: str = "session_id", seed: int = SEED
) -> tuple[DataFrame, dict[int, ClassBalance]]:
    """Add a 1-based ``fold`` column, stratified by class. Remainder rows go to the first folds.

    Also returns the class balance for each fold when it is used as the test set.
    """
    ordering = _StratifiedOrder(table, id_column, seed)
    class_counts = ordering.class_rows()
    fold_sizes = {
        label: [size // folds + (index < size % folds) for index in range(folds)]
        for label, size in class_counts.items()
    }
    fold_index = ordering.part(
        {label: list(accumulate(fold_sizes[label][:-1])) for label in class_counts}
    )
    balances = {
        index
        + 1: ClassBalance(
            class_counts, {label: fold_sizes[label][index] for label in class_counts}
        )
        for index in range(folds)
    }
    return table.withColumn("fold", fold_index + 1), balances
