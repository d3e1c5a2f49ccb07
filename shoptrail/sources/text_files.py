"""Utilities for reading text file headers and assigning line IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    shiftleft,
    when,
)

from shoptrail.sources import files
from shoptrail.sources.tables import create_local_table

# A line ID is a non-negative bigint: file number in the high bits, position in the low bits.
ID_BITS = 63

# The lower bits of monotonically_increasing_id, which hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


def _strip_scheme(uri: str) -> Column:
    return regexp_replace(uri, r"^[^/]*:/+", "")


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_path, header) for each non-empty file, preserving any carriage return."""
    # A scan cannot stop after each file's first line, so Spark's reader only lists the files.
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    first_lines = zip(uris, files.read_first_lines(spark, uris), strict=True)
    headers = [(uri, line) for uri, line in first_lines if line is not None]
    return create_local_table(spark, headers, "file_path string, header string")


def with_line_ids(scan_df: DataFrame, name: str, all_files: list[str]) -> DataFrame:
    """Add increasing, non-consecutive line IDs, ordered by file path and then position in the file.

    Each input split derives IDs from its byte offset, which avoids a shuffle or a second scan.
    The file number uses as few bits as needed. A file that overflows the rest raises an error.
    """
    position_bits = ID_BITS - len(all_files).bit_length()
    file_numbers = create_local_table(
        scan_df.sparkSession,
        enumerate(sorted(all_files)),
        "_file_no bigint, _uri string",
    )
    row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    indexed_df = scan_df.select(
        "*", col("_metadata").alias("_split"), row_index.alias("_row")
    )
    position = expr("2 * _split.file_block_start + _row")
    # A split has at most one line per byte, plus one. A file's last split may follow others in its
    # task and start at a higher row index, which is safe as it has no next split to collide with.
    is_last_split = expr(
        "_split.file_block_start + _split.file_block_length = _split.file_size"
    )
    is_in_range = (is_last_split | expr("_row < 2 * _split.file_block_length")) & (
        position < 2**position_bits
    )
    line_id = when(is_in_range, shiftleft("_file_no", position_bits) + position)
    line_id_error = raise_error(
        concat(lit("Cannot number the lines of "), "_split.file_path")
    )
    join_condition = _strip_scheme("_split.file_path") == _strip_scheme("_uri")
    return (
        indexed_df.join(file_numbers, join_condition, "left")
        .withColumn(name, coalesce(line_id, line_id_error))
        .drop("_split", "_row", *file_numbers.columns)
    )
