"""Spark session settings used by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count at which a key is treated as skewed and split across several tasks.
HOT_KEY_ROW_THRESHOLD = IntSetting("spark.shoptrail.hotKeyRows", 100_000)

# Maximum in-memory size, in bytes, for broadcasting a set of keys.
BROADCAST_KEY_BYTES = IntSetting("spark.shoptrail.broadcastKeyBytes", 64 * 2**20)

# Spark's limit on the number of distinct values that can be pivoted into columns.
MAX_CATEGORIES = IntSetting("spark.sql.pivotMaxValues", 10_000)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
