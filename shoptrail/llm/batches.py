"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm import arrays
from shoptrail.llm.tables import unused_column_name
from shoptrail.settings import IntSetting
from shoptrail.sources.workspace import ship_library

# Sending a batch to Python keeps several copies of it in memory, all off-heap.
BATCH_BYTES = IntSetting("spark.sql.execution.arrow.maxBytesPerBatch", 8 * 2**20)

# Intermediate arrays use about 30 times as much memory as the input text.
CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so batches of many tiny texts are also split.
_ROW_BYTES = 512

# M_TRIM_THRESHOLD and M_MMAP_THRESHOLD in bytes, keyed by mallopt(3) parameter number.
_MALLOC_OPTIONS = {-1: 128 * 2**20, -3: 32 * 2**20}

type Columns = Mapping[str, Any]


@lru_cache(maxsize=1)
def _configure_malloc(stage: int) -> None:
    """Configure this Python worker to reuse freed memory across chunks until the stage changes.

    By default it is returned to the kernel, and the page faults can cost as much as the computation.
    """
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.malloc_trim(0)
        for option, value in _MALLOC_OPTIONS.items():
            libc.mallopt(option, value)
        pa.set_memory_pool(pa.system_memory_pool())


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless already set."""
    ship_library(spark)
    spark.conf.set(
        BATCH_BYTES.key, spark.conf.get(BATCH_BYTES.key, str(BATCH_BYTES.default))
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return arrays.slice_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty Arrow batches."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _configure_malloc(TaskContext.get().stageId())
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes``, keeping each text intact."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch["text"], chunk_bytes)
        )


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column."""
    return map_partitions(
        df.withColumn("text", sanitized_text()),
        lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)),
        schema,
    )


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    inputs: list[Column],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` yields, in one or more chunks, for each batch of ``inputs``.

    Only the input columns are sent to Python, so the other columns may be of any type.
    """
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _configure_malloc(TaskContext.get().stageId())
        for batch in batches:
            for columns in func(*batch.flatten()):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unused_column_name(df)
    result_df = df.withColumn(result_col, arrow_udf(run, schema)(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def with_text_batch_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from each chunk of texts and any extra inputs."""

    def process_chunks(*columns: pa.Array) -> Iterator[Columns]:
        for row_slice in _chunk_slices(columns[0], chunk_bytes):
            yield func(*(column[row_slice] for column in columns))

    return with_batch_columns(
        docs, process_chunks, [sanitized_text(), *extra_inputs], schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into larger ones of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key value, rows) for each run of equal integer keys within each batch."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(*arrays.find_runs(keys), strict=True):
            yield int(keys[start]), batch.slice(start, length)
