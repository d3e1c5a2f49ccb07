"""Header-based reader for CSV logs whose schemas may differ between files."""

import csv
from collections import defaultdict
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    raise_error,
    translate,
    when,
)
from pyspark.sql.types import StringType

from shoptrail.functions.numbers import parse_decimal
from shoptrail.functions.text import column_named
from shoptrail.schema import LOG_SCHEMA, build_schema
from shoptrail.sources.csv_files import CSV_DIALECT
from shoptrail.sources.raw_export import NULL_MARKERS
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.text_files import read_headers, with_line_ids
from shoptrail.sources.workspace import materialize

# Columns that every click log file must contain.
REQUIRED_COLUMNS = ("session_id", "timestamp", "page_url", "event_type", "time_spent")


def _parse_number(text: Column) -> Column:
    infinity = when(text.rlike(r"(?i)\A[+-]?inf(inity)?\z"), text.try_cast("double"))
    return coalesce(parse_decimal(text), infinity)


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp_ntz with dashes or slashes in the date and a space or T before the time."""
    return translate(text, "/", "-").try_cast("timestamp_ntz")


def _raise_if_malformed(name: str, parsed: Column) -> Column:
    parse_error = raise_error(concat(lit(f"Malformed {name}: "), name))
    return when(isnotnull(name), coalesce(parsed, parse_error))


def _parse_header(header: str, file_path: str) -> list[str]:
    names = next(csv.reader([header]))
    if missing := [name for name in REQUIRED_COLUMNS if name not in names]:
        raise ValueError(f"The header of {file_path} lacks {', '.join(missing)}")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The header of {file_path} names a column twice")
    return names


def _read_files_with_header(
    spark: SparkSession, header: str, uris: list[str], all_uris: list[str]
) -> DataFrame:
    """Read files that share a header, with all columns as strings."""
    names = _parse_header(header, uris[0])
    escaped_paths = [
        unquote(uri).translate({ord(c): f"\\{c}" for c in "\\*?[]{}"}) for uri in uris
    ]
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        escaped_paths,
        schema=build_schema(**dict.fromkeys(names, StringType())),
        multiLine=True,
        lineSep=None if header.endswith("\r") else "\n",
        mode="FAILFAST",
    )
    if "event_seq" not in names:
        raw_df = with_line_ids(raw_df, "event_seq", all_uris)
    columns = {name: column_named(name).cast("string") for name in raw_df.columns}
    return raw_df.withColumns(
        {name: when(~text.isin(*NULL_MARKERS), text) for name, text in columns.items()}
    )


def read_log_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV files under a path into one materialized log, using each file's own header.

    Missing columns, empty fields and common null markers become null. If event_seq is absent, it
    is generated from the file and row position. Extra columns follow the standard ones, sorted by
    name, and are cast to double if all their values are numeric. Malformed records, unparseable
    timestamps or numbers, and missing required columns raise an error.
    """
    uris_by_header = defaultdict(list)
    # Collects only one row per file, as Spark's own file listing does.
    for uri, header in sorted(read_headers(spark, path).collect()):
        uris_by_header[header].append(uri)
    all_uris = [uri for uris in uris_by_header.values() for uri in uris]
    source_dfs = [
        _read_files_with_header(spark, header, uris, all_uris)
        for header, uris in uris_by_header.items()
    ]
    empty_df = create_local_table(
        spark, [], build_schema(**dict.fromkeys(LOG_SCHEMA.names, StringType()))
    )
    raw_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs, empty_df
    )

    extra_columns = sorted(set(raw_df.columns) - set(LOG_SCHEMA.names))
    parsed = {
        "event_seq": col("event_seq").try_cast("bigint"),
        "timestamp": _parse_timestamp(col("timestamp")),
        "time_spent": _parse_number(col("time_spent")),
    }
    log = materialize(
        raw_df.select(*LOG_SCHEMA.names, *map(column_named, extra_columns)).withColumns(
            {name: _raise_if_malformed(name, value) for name, value in parsed.items()}
        )
    )
    if not extra_columns:
        return log
    numeric_exprs = {name: _parse_number(column_named(name)) for name in extra_columns}
    numeric_checks = [
        count(expr) == count(column_named(name)) for name, expr in numeric_exprs.items()
    ]
    # Predicate pushdown lets the scan skip the parts of the log that have no extra column values.
    rows_with_extras = log.where(
        reduce(or_, [column_named(name).isNotNull() for name in extra_columns])
    )
    is_numeric = dict(
        zip(extra_columns, rows_with_extras.agg(*numeric_checks).first(), strict=True)
    )
    return log.withColumns(
        {name: numeric_exprs[name] for name in extra_columns if is_numeric[name]}
    )
