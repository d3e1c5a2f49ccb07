"""Exact key counting that shuffles integers as packed binary records."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import arrays
from shoptrail.llm.batches import (
    Columns,
    coalesce_batches,
    map_partitions,
    rebatch_by_key,
)
from shoptrail.settings import SHUFFLE_PARTITIONS

_COMBINE_BUFFER_KEYS = 3_000_000
_KEY_AND_COUNT_BYTES = [8, 4]

# Tasks aggregate a few shards at a time, so only a fraction of a partition is ever in memory.
_SHARDS_PER_PARTITION = 32


def pack_by_shard(
    shard_ids: np.ndarray, fields: list[np.ndarray], widths: list[int]
) -> Columns:
    """Return one (shard, records) row per shard, packing fields to the given byte widths."""
    order = arrays.stable_argsort(shard_ids)
    starts, sizes = arrays.find_runs(shard_ids[order])
    records = arrays.pack_records(
        [field.take(order) for field in fields], widths, sizes
    )
    return {"shard": shard_ids[order[starts]], "records": records}


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    build_output: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Count the 64-bit keys extracted from a DataFrame, with a map-side combine before the shuffle.

    ``build_output`` receives sorted keys and their totals. Each key appears in exactly one call.
    """
    num_shards = _SHARDS_PER_PARTITION * SHUFFLE_PARTITIONS.read(df.sparkSession)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        key_batches = (pa.record_batch({"key": keys}) for keys in extract_keys(batches))
        for batch in coalesce_batches(key_batches, _COMBINE_BUFFER_KEYS):
            keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            shard_ids = arrays.mix64(keys.view(np.uint64)) % num_shards
            yield pack_by_shard(shard_ids, [keys, counts], _KEY_AND_COUNT_BYTES)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "shard"):
            keys, counts = arrays.unpack_records(batch["records"], _KEY_AND_COUNT_BYTES)
            order = np.argsort(keys)
            starts, lengths = arrays.find_runs(keys[order])
            yield build_output(
                keys[order[starts]], arrays.list_sums(counts[order], lengths)
            )

    packed_df = map_partitions(df, combine, "shard bigint, records binary")
    return map_partitions(
        packed_df.repartition("shard").sortWithinPartitions("shard"),
        merge_counts,
        schema,
    )
