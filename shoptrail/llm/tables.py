"""Helpers for materialising intermediate results and joining them back to the documents."""

from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from shoptrail.settings import BROADCAST_KEY_BYTES, session_settings
from shoptrail.sources.workspace import materialize

# Estimated size of a row with a few numeric columns, including broadcast hash table overhead.
ROW_BYTES = 96

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action deletes its shuffle files as soon as it finishes."""
    return session_settings(spark, _LOW_DISK_CONF)


def store(table: DataFrame) -> DataFrame:
    """Materialise the table to shared storage so that it survives executor loss."""
    with eager_shuffle_cleanup(table.sparkSession):
        return materialize(table)


def unused_column_name(*tables: DataFrame) -> str:
    """Return a column name that does not collide with any column in the given tables."""
    used_names = {name.lower() for table in tables for name in table.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in used_names
    )


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only duplicate rows share it."""
    doc_id = col("doc_id").cast("bigint")
    digest = xxhash64(doc_id, col("text").cast("string"))
    return struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("key")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = ROW_BYTES) -> DataFrame:
    """Add a broadcast hint if a materialised table's estimated size is within the session limit.

    Larger tables use a shuffle join. Since the input is a plain scan, Spark can split skewed keys.
    """
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    is_small = (total_bytes or 0) <= BROADCAST_KEY_BYTES.read(df.sparkSession)
    return broadcast(df) if is_small else df


def join_by_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a table on its ``key`` column (left, inner, left_semi or left_anti)."""
    left_key = unused_column_name(docs, keyed_df)
    value_cols = [name for name in keyed_df.columns if name != "key"]
    left = docs.withColumn(left_key, row_key()).drop(*value_cols)
    right = keyed_df.withColumnRenamed(
        "key", right_key := unused_column_name(left, keyed_df)
    )
    return left.join(right, col(left_key) == col(right_key), how).drop(
        left_key, right_key
    )
