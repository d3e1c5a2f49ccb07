"""Readers and writers for Parquet tables."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schema
from shoptrail.sources import files

# Input tables with an enforced schema. Any other table is loaded with its stored schema.
_DECLARED_SCHEMAS = {
    "click_log": schema.LOG_SCHEMA,
    "click_feed": schema.FEED_SCHEMA,
    "click_export": schema.EXPORT_LINES_SCHEMA,
    "prior_segments": schema.SEGMENTS_SCHEMA,
    "segment_names": schema.SEGMENT_NAMES_SCHEMA,
    "scorer_factors": schema.FACTORS_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from ``data_dir``, enforcing its schema if one is declared."""
    df = read_table(spark, input_path(data_dir, name))
    if name not in _DECLARED_SCHEMAS:
        return df
    declared_schema = _DECLARED_SCHEMAS[name]
    if missing := [
        column for column in declared_schema.names if column not in df.columns
    ]:
        raise ValueError(f"{input_path(data_dir, name)} lacks the columns {missing}")
    return df.to(declared_schema)


def read_table(
    spark: SparkSession, *candidates: str, fallback: DataFrame | None = None
) -> DataFrame:
    """Read the table at the first candidate path that exists, or return the fallback.

    The fallback is used only if no path exists. An existing but unreadable table raises an error.
    """
    for path in candidates:
        if files.exists(spark, path):
            return spark.read.parquet(path)
    if fallback is None:
        raise FileNotFoundError(f"There is no table at {' or '.join(candidates)}")
    return fallback


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at the path and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], table_schema: StructType | str
) -> DataFrame:
    """Create a small local relation from Python rows. Its size is known and scans need no job."""
    struct_type = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
