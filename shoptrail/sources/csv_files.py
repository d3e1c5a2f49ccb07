"""CSV readers and writers for reports, manually maintained side files and log exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    from_json,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.numbers import nan_to_null
from shoptrail.functions.text import column_named
from shoptrail.schema import LOG_SCHEMA
from shoptrail.sources import files

# RFC 4180. Spark's defaults treat backslashes and NULs as special, trim whitespace and
# truncate timestamps.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Quoted values may span lines. An explicit lineSep preserves carriage returns within values.
_INTERNAL_CSV_OPTIONS = {**CSV_DIALECT, "multiLine": True, "lineSep": "\n"}

# With a Unicode noncharacter as the null marker, an unquoted empty field is read as null and ""
# as an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\ufdd0"}

# Multiline CSV is not splittable, so limit the file size to bound the work per read task.
_ROWS_PER_LOG_FILE = 1_000_000


def write_report(
    report: DataFrame, path: str, sort_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Overwrite a CSV report, including a header, and read it back.

    Array columns are serialized as JSON. Spark coalesces small sorted partitions, so a report
    is a single file unless it is large.
    """
    array_fields = [
        field for field in report.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = report.withColumns(
        {field.name: to_json(column_named(field.name)) for field in array_fields}
    )
    sorted_df = serialized_df.orderBy(*sort_columns) if sort_columns else serialized_df
    sorted_df.write.mode("overwrite").options(**_INTERNAL_CSV_OPTIONS).csv(path)

    reader = report.sparkSession.read.options(
        **_INTERNAL_CSV_OPTIONS, **_KEEP_EMPTY_STRING_OPTIONS
    )
    return reader.csv(path, schema=serialized_df.schema).withColumns(
        {
            field.name: from_json(column_named(field.name), field.dataType)
            for field in array_fields
        }
    )


def read_side_file(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Read a small CSV table with a header, or return the fallback if the path does not exist.

    Without a schema, types are inferred. With one, columns are matched by name, ignoring case and
    order. A missing ``row_no`` column is generated in file path order, then line order.
    """
    if not files.exists(spark, path):
        if fallback is None:
            raise FileNotFoundError(f"There is no side file at {path}")
        return fallback
    reader = spark.read.options(**CSV_DIALECT, **_KEEP_EMPTY_STRING_OPTIONS)
    df = reader.csv(path, multiLine=True, inferSchema=schema is None)
    if schema is None:
        return df
    actual_columns = {name.lower() for name in df.columns}
    if missing := sorted(set(schema.names) - actual_columns - {"row_no"}):
        raise ValueError(f"{path} lacks the columns {missing}")
    if "row_no" not in actual_columns:
        sort_key = struct("_metadata.file_path", monotonically_increasing_id())
        row_no = row_number().over(Window.orderBy("row_no"))
        df = df.withColumn("row_no", sort_key).withColumn("row_no", row_no)
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def write_log_csv(
    log: DataFrame,
    path: str,
    columns: Sequence[str] = tuple(LOG_SCHEMA.names),
    **options: str,
) -> None:
    """Overwrite a CSV directory with the log. Nulls, NaNs and empty strings become empty fields.

    ``options`` are passed to Spark's CSV writer, for example to override timestampNTZFormat.
    """
    output_df = log.select(*columns).withColumn("time_spent", nan_to_null("time_spent"))
    writer = output_df.write.mode("overwrite").option(
        "maxRecordsPerFile", _ROWS_PER_LOG_FILE
    )
    writer.options(**_INTERNAL_CSV_OPTIONS | options).csv(path, emptyValue="")


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by ``write_log_csv``, failing on malformed records."""
    return spark.read.options(**_INTERNAL_CSV_OPTIONS).csv(
        path, schema=LOG_SCHEMA, mode="FAILFAST"
    )
