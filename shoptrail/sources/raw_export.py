"""Parser for raw web server CSV exports: one record per line, possibly malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

from shoptrail.functions.numbers import parse_decimal
from shoptrail.functions.times import parse_timestamp
from shoptrail.schema import EXPORT_LINES_SCHEMA, LOG_SCHEMA
from shoptrail.sources.text_files import read_headers, with_line_ids

RECORD_FIELDS = tuple(name for name in LOG_SCHEMA.names if name != "event_seq")
HEADER = ",".join(RECORD_FIELDS)

# Header for exports that include the line ID as their first field.
HEADER_WITH_EVENT_SEQ = f"event_seq,{HEADER}"

# Missing-value markers used by spreadsheets, databases and C libraries.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RECORD_FIELDS) - 1}}}\z"
)


def _read_common_header(spark: SparkSession, path: str) -> str:
    """Return the header shared by all export files.

    Fields are parsed by position, so unexpected or inconsistent headers raise ValueError.
    """
    header = rtrim("header", lit("\r"))
    path_by_header = dict(
        read_headers(spark, path).groupBy(header).agg(F.min("file_path")).head(3)
    )
    for header, file_path in path_by_header.items():
        if header != HEADER and list(path_by_header) != [HEADER_WITH_EVENT_SEQ]:
            raise ValueError(
                f"{file_path} does not begin with the export's header but with {header[:200]!r}; "
                "logs of other layouts are read by read_log_by_header"
            )
    return next(iter(path_by_header), HEADER)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines from CSV files, or from a Parquet table if the path ends in ``.parquet``.

    If the CSV files have no leading ID field, line IDs are generated in file path order,
    then line order.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)

    raw_df = spark.read.text(path, recursiveFileLookup=True)
    lines = raw_df.selectExpr("_metadata.file_name", "value AS line")
    if _read_common_header(spark, path) == HEADER:
        lines_with_ids = with_line_ids(lines, "line_id", raw_df.inputFiles())
    else:
        parts = split("line", ",", 2)
        lines_with_ids = lines.where(
            ~col("line").isin("", HEADER_WITH_EVENT_SEQ)
        ).withColumns({"line_id": parts[0].cast("bigint"), "line": parts[1]})
    return lines_with_ids.select(*EXPORT_LINES_SCHEMA.names)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Spark's CSV parser would repair unescaped quotes instead of reporting them. Most lines
    contain no quotes and only need a plain split.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted_fields = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"("?)', "$1")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), unquoted_fields
    )


def _nullable_field(position: int) -> Column:
    field = f"get(fields, {position})"
    return expr(f"if({field} IN {NULL_MARKERS}, NULL, {field})")


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields with an ``accepted`` flag, skipping headers and empty lines.

    The ``line`` and ``reason`` columns are populated only for rejected records.
    """
    line = col("line")
    timestamp = parse_timestamp(col("timestamp"))
    time_spent = parse_decimal(col("time_spent"))
    reason = (
        when(~array_size("fields").eqNullSafe(len(RECORD_FIELDS)), "fields")
        .when(isnotnull("timestamp") & isnull(timestamp), "timestamp")
        .when(isnotnull("time_spent") & isnull(time_spent), "time_spent")
    )
    return (
        lines.where(~line.isin("", HEADER))
        # The generator blocks predicate pushdown, so each line is split only once.
        .withColumn("fields", explode(array(_split_fields(line))))
        .withColumns(
            {
                name: _nullable_field(position)
                for position, name in enumerate(RECORD_FIELDS)
            }
        )
        .withColumns(
            {"timestamp": timestamp, "time_spent": time_spent, "reason": reason}
        )
        .withColumns(
            {"line": when(isnotnull("reason"), line), "accepted": isnull("reason")}
        )
        .drop("fields")
    )


def parse_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batch or streaming export lines into a typed log and rejected lines.

    Headers and empty lines are dropped. The rejection reason is the first failed check:
    'fields' (not exactly eleven correctly quoted fields), 'timestamp' or 'time_spent' (present but
    unparseable). In the log, line_id becomes event_seq, and whitespace and case are preserved.
    """
    records = validate_records(lines)
    return select_accepted_log(records), rejected_lines(records)


def select_accepted_log(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records that passed validation as a log, with any requested extra columns."""
    return records.where("accepted").selectExpr(
        "line_id AS event_seq", *RECORD_FIELDS, *extra_columns
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return records.where("NOT accepted").select(*EXPORT_LINES_SCHEMA.names, "reason")
