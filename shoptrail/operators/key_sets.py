"""Filter by key when a table is too large for a full scan or shuffle.

An incoming batch affects a small fraction of the log. Its keys are summarized as a few range
predicates, which Spark pushes down so that Parquet can skip files and pages. An exact join
follows, using a broadcast if the key set is small. Integer keys bucketed into short arrays use a
fifth of the memory, so more of them can be broadcast. Larger sets are first pruned to the keys
present in the table, which reads only its key columns and often leaves few keys.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shoptrail.operators.skew import HotKeys
from shoptrail.settings import BROADCAST_KEY_BYTES
from shoptrail.sources.workspace import materialize

# Per-entry overhead of a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 40

# In an array of about this length, an integer costs 8 bytes plus amortized entry overhead.
_KEYS_PER_LIST, _BYTES_PER_LISTED_KEY = 32, 10
_LIST_NUMBER = "_list_number"
_LIST = "_listed_keys"

# Limit on the number of ranges per filter. A lower limit widens them but never excludes a key.
_MAX_RANGES = 128


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR, as a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])


def _build_range_filter(
    intervals: DataFrame, column: str, min_value: int, max_value: int
) -> Column:
    width = (max_value - min_value) // _MAX_RANGES + 1
    buckets = intervals.groupBy(expr(f"low DIV {width}")).agg(
        F.min("low"), F.max("high")
    )
    merged = []
    for _, low, high in sorted(buckets.collect()):
        if merged and low <= merged[-1][1] + width:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return _any_of([col(column).between(low, high) for low, high in merged])


def within_intervals(column: str, intervals: DataFrame) -> Column:
    """Build a bounded-size predicate matching a superset of the (low, high) integer intervals."""
    intervals = intervals.toDF("low", "high").dropna()
    min_value, max_value = intervals.agg(F.min("low"), F.max("high")).first()
    return (
        lit(False)
        if min_value is None
        else _build_range_filter(intervals, column, min_value, max_value)
    )


class KeySet:
    """A set backed by a key-only DataFrame, which is read repeatedly and so should be cheap."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._names = keys.columns
        first_column, dtype = keys.dtypes[0]
        self._is_ranged = dtype in ("bigint", "string")
        bound_aggs = (
            [F.min(first_column), F.max(first_column)] if self._is_ranged else []
        )
        key_bytes = octet_length(concat_ws("", *self._names))
        stats = keys.agg(count("*"), F.sum(key_bytes + _BYTES_PER_ENTRY), *bound_aggs)
        self._count, estimated_bytes, *self._bounds = stats.first()
        max_bytes = BROADCAST_KEY_BYTES.read(keys.sparkSession)
        self._fits_as_rows = (estimated_bytes or 0) <= max_bytes
        self._is_small = self._fits_as_rows or (
            keys.dtypes == [(first_column, "bigint")]
            and self._count * _BYTES_PER_LISTED_KEY <= max_bytes
        )

    @cached_property
    def _in_range(self) -> Column:
        """A range predicate on the first key column that matches every key in the set."""
        if not self._is_ranged:
            return lit(True)
        first_column, (min_value, max_value) = self._names[0], self._bounds
        if isinstance(min_value, int):
            intervals = (
                self._keys.select(first_column, first_column)
                .toDF("low", "high")
                .dropna()
            )
            return _build_range_filter(intervals, first_column, min_value, max_value)
        return col(first_column).between(min_value, max_value)

    def _broadcast_join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits_as_rows:
            return df.join(broadcast(self._keys), self._names, how)
        key = col(self._names[0])
        bucket_id = pmod(
            xxhash64(key.try_cast("bigint")), self._count // _KEYS_PER_LIST + 1
        )
        buckets = self._keys.groupBy(bucket_id.alias(_LIST_NUMBER)).agg(
            collect_set(key).alias(_LIST)
        )
        join_condition = (bucket_id == col(_LIST_NUMBER)) & array_contains(_LIST, key)
        return df.join(broadcast(buckets), join_condition, how)

    def _narrowed_to(self, df: DataFrame) -> "KeySet":
        """Prune the set to the keys present in ``df`` when that may avoid shuffling wide rows."""
        if self._is_small or len(df.columns) <= 2 * len(self._names):
            return self
        table_keys = df.where(self._in_range).select(self._names).distinct()
        return KeySet(
            materialize(table_keys.join(self._keys, self._names, "left_semi"))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (semi join). ``df`` may have duplicate keys."""
        return self._narrowed_to(df)._keep(df)

    def _keep(self, df: DataFrame) -> DataFrame:
        candidates = df.where(self._in_range)
        if self._is_small:
            return self._broadcast_join(candidates, "left_semi")
        return HotKeys.find(candidates, *self._names).join(
            candidates, self._keys.distinct(), "left_semi"
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set (anti join). Expects one row per key."""
        return self._narrowed_to(df)._drop(df)

    def _drop(self, df: DataFrame) -> DataFrame:
        if self._is_small:
            return self._broadcast_join(df, "left_anti")
        unmatched = df.where(self._in_range).join(self._keys, self._names, "left_anti")
        return unmatched.unionByName(df.where(~self._in_range.eqNullSafe(True)))

    def absent_from(self, df: DataFrame) -> DataFrame:
        """Return the keys in the set that do not appear in ``df``."""
        matched_keys = self.keep(df.select(self._names)).distinct()
        return self._keys.join(matched_keys, self._names, "left_anti")
