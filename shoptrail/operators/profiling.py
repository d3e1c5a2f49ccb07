"""Data profiling for raw tables, before any cleaning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from shoptrail.functions.numbers import nan_to_null, percent
from shoptrail.functions.text import column_named
from shoptrail.operators.quantiles import exact_quantiles, summary_stat_aggs
from shoptrail.sources.tables import create_local_table

# The sections of a profile that count events by value.
DISTRIBUTION_SECTIONS = ("hour", "event_type", "page_category", "device_type")

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_types(table: DataFrame) -> DataFrame:
    """Return the position, name and type of each column."""
    rows = [
        (position, *column) for position, column in enumerate(table.dtypes, start=1)
    ]
    return create_local_table(
        table.sparkSession, rows, "position int, column_name string, type string"
    )


def first_rows(log: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` ingested events as a preview."""
    # Scan only event_seq first, so the full-row read can skip nearly all of the log.
    first_ids = log.select("event_seq").orderBy("event_seq").limit(count).collect()
    return log.where(col("event_seq").isin([row.event_seq for row in first_ids]))


def _is_missing(field: StructField) -> Column:
    column = column_named(field.name)
    can_be_nan = isinstance(field.dataType, FloatType | DoubleType)
    return isnull(nan_to_null(column) if can_be_nan else column)


def _profile_entry(section: str, item: Column, n: Column) -> Column:
    return struct(lit(section).alias("section"), item.alias("item"), n.alias("n"))


def profile_log(log: DataFrame) -> DataFrame:
    """Profile shape, missing values and four distributions as (section, item, n, pct) rows.

    Values are compared without normalization. ``pct`` is set only for device types. The log is
    scanned once to count each combination of values, and those counts are rolled up per section.
    """
    fields = log.schema.fields
    grouped_counts = log.groupBy(
        hour("timestamp").alias("hour"), *DISTRIBUTION_SECTIONS[1:]
    ).agg(
        F.count("*").alias("events"),
        array(*[count_if(_is_missing(field)) for field in fields]).alias("missing"),
    )
    event_count = col("events")
    missing_counts = col("missing")
    entries = [
        _profile_entry("shape", lit("rows"), event_count),
        *[
            _profile_entry("missing", lit(field.name), missing_counts[i])
            for i, field in enumerate(fields)
        ],
        *[
            _profile_entry(name, col(name).cast("string"), event_count)
            for name in DISTRIBUTION_SECTIONS
        ],
    ]
    observed = grouped_counts.select(inline(array(*entries))).where(
        "item IS NOT NULL AND n > 0"
    )
    shape = create_local_table(
        log.sparkSession,
        [("shape", "rows", 0), ("shape", "columns", len(fields))],
        observed.schema,
    )
    counts = (
        observed.unionByName(shape)
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n"))
    )
    section_pct = percent("n", F.sum("n").over(Window.partitionBy("section")))
    return counts.withColumn("pct", when(col("section") == "device_type", section_pct))


def _numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType) and field.name != "event_seq"
    ]


def _unpivot_numeric_columns(table_name: str, table: DataFrame) -> DataFrame:
    """Unpivot the numeric columns into one row per value."""
    column_names = _numeric_columns(table)
    if not column_names:
        schema = "table_name string, column_name string, value double"
        return create_local_table(table.sparkSession, [], schema)
    double_columns = [
        nan_to_null(column_named(name).cast("double")).alias(name)
        for name in column_names
    ]
    unpivoted = table.select(double_columns).unpivot([], None, "column_name", "value")
    return unpivoted.withColumn("table_name", lit(table_name))


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column.

    Nulls and NaNs are ignored. event_seq is excluded because it is an id. Each table is read once.
    """
    keys = ["table_name", "column_name"]
    values = reduce(
        DataFrame.unionByName, map(_unpivot_numeric_columns, tables, tables.values())
    )
    stats = exact_quantiles(
        values, keys, "value", _QUARTILES, *summary_stat_aggs("value")
    )
    columns = [
        (name, column) for name in tables for column in _numeric_columns(tables[name])
    ]
    columns_df = create_local_table(
        values.sparkSession, columns, "table_name string, column_name string"
    )
    return (
        columns_df.coalesce(1)
        .join(stats, keys, "left")
        .fillna(0, ["n"])
        .select(*keys, "n", "mean", "stddev", "min_value", *_QUARTILES, "max_value")
    )
