"""Normalize the column names and types of a user-supplied table for modelling."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from shoptrail.functions.numbers import finite_or_null, parse_decimal
from shoptrail.functions.text import column_named
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.workspace import materialize

# Column name substrings used to detect the ID and label columns.
ID_HINTS = ("id",)
LABEL_HINTS = ("convert", "purchase", "buy", "target", "label")

_ASCII_WHITESPACE = " \t\n\v\f\r"


def find_column(
    names: Sequence[str], standard_name: str, hints: Sequence[str]
) -> str | None:
    """Return the standard name if present, else the first name containing a hint, ignoring case."""
    if standard_name in names:
        return standard_name
    return next(
        (name for name in names if any(hint in name.lower() for hint in hints)), None
    )


def _rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    if old_name not in df.columns:
        raise ValueError(f"There is no column {old_name!r} among {df.columns}")
    if old_name != new_name and new_name in df.columns:
        raise ValueError(
            f"{old_name!r} cannot become {new_name!r}, which the table already has"
        )
    return df.toDF(*[new_name if name == old_name else name for name in df.columns])


def resolve_column(
    df: DataFrame, standard_name: str, hints: Sequence[str], taken: Sequence[str] = ()
) -> DataFrame:
    """Rename the column matching the hints to the standard name, skipping ``taken`` columns."""
    source_name = find_column(
        [name for name in df.columns if name not in taken], standard_name, hints
    )
    if source_name is None:
        raise ValueError(
            f"There is no {standard_name!r} column, and no name in {df.columns} "
            f"holds any of {list(hints)}"
        )
    return _rename_column(df, source_name, standard_name)


def with_row_numbers(df: DataFrame, column_name: str) -> DataFrame:
    """Add consecutive zero-based row numbers, following the row order if the input is sorted.

    Partition-local IDs are offset by the row count of the preceding partitions, which avoids
    shuffling the rows. The local IDs are materialized first so that they stay stable.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_part": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition.
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_local"), count("*")).collect()
    )
    start_indices = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    ]
    offsets_df = create_local_table(
        df.sparkSession, offsets, "_part int, _shift bigint"
    )
    return indexed_df.join(broadcast(offsets_df), "_part").select(
        (col("_local") + col("_shift")).alias(column_name),
        *map(column_named, df.columns),
    )


def with_generated_ids(df: DataFrame, entity: str) -> DataFrame:
    """Prepend an ``<entity>_id`` column with IDs ``<entity>_0`` to ``<entity>_<n-1>``."""
    id_column = f"{entity}_id"
    row_id = concat(lit(f"{entity}_"), col(id_column).cast("string"))
    return with_row_numbers(df, id_column).withColumn(id_column, row_id)


def resolve_id(df: DataFrame, entity: str, id_column: str | None = None) -> DataFrame:
    """Rename the given or detected ID column to ``<entity>_id``, generating IDs if none exists."""
    standard_name = f"{entity}_id"
    source_name = id_column or find_column(df.columns, standard_name, ID_HINTS)
    return (
        with_generated_ids(df, entity)
        if source_name is None
        else _rename_column(df, source_name, standard_name)
    )


def resolve_session_columns(
    df: DataFrame, id_column: str | None = None, label_column: str | None = None
) -> DataFrame:
    """Rename a labelled table's ID column to session_id and its label column to converted."""
    df = resolve_id(df, "session", id_column)
    if label_column:
        return _rename_column(df, label_column, "converted")
    return resolve_column(df, "converted", LABEL_HINTS)


def _to_finite_double(field: StructField) -> Column:
    column = column_named(field.name)
    if isinstance(field.dataType, NumericType | BooleanType):
        number = finite_or_null(column.cast("double"))
    else:
        number = parse_decimal(btrim(column.cast("string"), lit(_ASCII_WHITESPACE)))
    return coalesce(number, lit(0.0)).alias(field.name)


def coerce_numeric(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, followed by every other column cast to a finite double.

    Nulls, NaN, infinity and strings that are not plain decimal numbers all become 0.
    """
    feature_fields = [field for field in df.schema if field.name not in keep]
    if not feature_fields:
        raise ValueError(f"There is no feature column besides {list(keep)}")
    return df.select(*keep, *map(_to_finite_double, feature_fields))
