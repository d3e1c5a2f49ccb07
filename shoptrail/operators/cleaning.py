"""Cleaning and enrichment of the raw log. Cleaning never drops an event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    raise_error,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType

from shoptrail.functions.numbers import flag
from shoptrail.functions.text import column_named, page_domain
from shoptrail.functions.times import calendar_fields
from shoptrail.operators.sessions import (
    SESSION_METRICS,
    is_bounced,
    has_multiple_events,
    session_summary,
)
from shoptrail.operators.skew import salted_join
from shoptrail.schema import CATEGORY_COLUMNS, LOG_SCHEMA, UNKNOWN

# The columns that cleaning adds to each event.
EVENT_FIELDS = ("hour", "day", "day_of_week", "is_weekend", "page_domain")

# No metric depends on these columns, so the input may omit them.
_OPTIONAL_COLUMNS = ("ip_address", "browser")

# Input types that cast unambiguously to the log schema. All other log columns must be strings.
_ACCEPTED_TYPES = {
    "event_seq": (IntegralType,),
    "user_id": (StringType, IntegralType),
    "session_id": (StringType, IntegralType),
    "timestamp": (TimestampNTZType, StringType),
    "time_spent": (NumericType,),
}


def conform_log(df: DataFrame) -> DataFrame:
    """Validate a DataFrame against the log schema and cast its columns to the expected types.

    Extra columns pass through. String timestamps are parsed, and a malformed value fails the job.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in LOG_SCHEMA:
        name, expected_type = field.name, field.dataType
        if name not in actual_types:
            if name not in _OPTIONAL_COLUMNS:
                errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], _ACCEPTED_TYPES.get(name, StringType)):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
        elif actual_types[name] != expected_type:
            cast_error = raise_error(concat(lit(f"Malformed {name}: "), name))
            cast_value = coalesce(col(name).try_cast(expected_type), cast_error)
            casts[name] = when(isnotnull(name), cast_value)
    if errors:
        raise ValueError(f"The input is not a click log: {'; '.join(errors)}")
    return df.withColumns(casts)


def clean_events(log: DataFrame) -> DataFrame:
    """Lowercase category columns and add calendar fields and page_domain. Supports streaming."""
    lowercased = {name: lower(name) for name in CATEGORY_COLUMNS if name in log.columns}
    return log.withColumns(
        {
            **lowercased,
            **calendar_fields("timestamp"),
            "page_domain": page_domain("page_url"),
        }
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null and NaN numbers with 0 and null strings with 'unknown'. Timestamps stay null."""
    return df.fillna(0).fillna(UNKNOWN)


def enrich_events(log: DataFrame) -> DataFrame:
    """Clean each event and add its session's metrics and behaviour flags.

    Nulls are filled last, so that missing durations do not lower averages and events without a
    session id are not grouped into a session.
    """
    log = conform_log(log)
    joined = salted_join(log, session_summary(log), "session_id", "left")
    # Clean after the join to avoid shuffling the derived columns.
    return fill_missing(
        clean_events(joined).select(
            *map(column_named, log.columns),
            *EVENT_FIELDS,
            *SESSION_METRICS,
            flag(has_multiple_events()).alias("is_returning_user"),
            flag(is_bounced()).alias("is_bounce"),
        )
    )
