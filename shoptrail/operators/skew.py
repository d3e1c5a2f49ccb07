"""Hot key detection and salted joins for skewed data.

Kiosks, crawlers and anonymous visitors put a large share of a log under one session or user.
Partial aggregation before the shuffle protects aggregates from skew, but not joins or windows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.functions.text import column_named
from shoptrail.settings import HOT_KEY_ROW_THRESHOLD, SHUFFLE_PARTITIONS
from shoptrail.sources.tables import create_local_table

# Size limit for the broadcast table of hot keys. Any key beyond the limit holds less than
# 0.01% of the rows and is processed as a regular key, with exact results.
MAX_HOT_KEYS = 10_000

# Several small splits per task balance better across hash partitions than one large split.
_SPLITS_PER_TASK = 4

_SAMPLED_ROWS_PER_HOT_KEY = 200
_HASH = "_key_hash"
_WAYS = "_ways"
_SALT = "_salt"


def _key_hash(keys: tuple[str, ...]) -> Column:
    return xxhash64(*[col(key).cast("string") for key in keys])


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a set of key columns, including null.

    ``ways`` holds the number of splits per hot key, and ``pieces`` is the capped total across
    keys. Both are estimated from a sample, which only affects partitioning: every row is
    processed, and results are the same regardless of which keys are classified as hot.
    """

    keys: tuple[str, ...]
    ways: DataFrame | None = None
    pieces: int = 0

    @classmethod
    def find(cls, df: DataFrame, *keys: str, at_most: float = math.inf) -> "HotKeys":
        """Detect hot keys in a single scan of the key columns.

        ``at_most`` is a known upper bound on the rows per key. The scan is skipped if it is
        below the hot key threshold.
        """
        spark = df.sparkSession
        threshold = HOT_KEY_ROW_THRESHOLD.read(spark)
        if at_most < threshold:
            return cls(keys)
        sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        hot_key_counts = (
            df.select(*keys)
            .sample(fraction=sample_threshold / threshold, seed=0)
            .groupBy(_key_hash(keys))
            .count()
            .where(col("count") >= sample_threshold)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        if not hot_key_counts:
            return cls(keys)
        max_splits = _SPLITS_PER_TASK * SHUFFLE_PARTITIONS.read(spark)
        splits_by_hash = {
            key_hash: min(
                math.ceil(_SPLITS_PER_TASK * count / sample_threshold), max_splits
            )
            for key_hash, count in hot_key_counts
        }
        splits_df = create_local_table(
            spark, splits_by_hash.items(), f"{_HASH} bigint, {_WAYS} int"
        )
        return cls(keys, splits_df, min(sum(splits_by_hash.values()), max_splits))

    def __bool__(self) -> bool:
        return self.ways is not None

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.ways), _key_hash(self.keys) == col(_HASH), how)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with regular keys and rows with hot keys."""
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with one row per key: inner, left, left_semi or left_anti.

        A hot key's rows are salted and its lookup row is replicated for every salt. Spark's
        built-in skew handling does not apply because these joins are adjacent to an aggregate on
        the join key. The salt is derived from row content, so it is stable across task retries.
        """
        keys = list(self.keys)
        if not self:
            return df.join(lookup_df, keys, how)
        num_splits = coalesce(_WAYS, lit(1))
        hash_columns = ["event_seq"] if "event_seq" in df.columns else df.columns
        salt = pmod(F.hash(*map(column_named, hash_columns)), num_splits)
        all_salts = explode(sequence(lit(0), num_splits - 1))
        salted_df = self._match(df, "left").withColumn(_SALT, salt).drop(_HASH, _WAYS)
        replicated_df = (
            self._match(lookup_df, "left")
            .withColumn(_SALT, all_salts)
            .drop(_HASH, _WAYS)
        )
        return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting any hot keys."""
    return HotKeys.find(df, join_key).join(df, lookup_df, how)
