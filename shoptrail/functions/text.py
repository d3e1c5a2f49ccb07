"""String helpers for categorical values, URLs and column names."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
)

from shoptrail.schema import UNKNOWN


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def string_array_literal(values: list[str]) -> Column:
    """Build a string array from a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(values)), "array<string>")


def null_to_unknown(col: Column | str) -> Column:
    """Replace null with 'unknown'."""
    return coalesce(col, lit(UNKNOWN))


def user_id_or_unknown() -> Column:
    """Return the user_id column with all anonymous users mapped to 'unknown'."""
    return null_to_unknown("user_id").alias("user_id")


def category(name: str) -> Column:
    """Lowercase the named column and replace null with 'unknown'. Whitespace is not trimmed."""
    return null_to_unknown(lower(name)).alias(name)


def is_event(event_type: str) -> Column:
    """Check whether the lowercased event_type column equals the given value."""
    return lower("event_type") == event_type


def page_domain(url: Column | str) -> Column:
    """Extract the first segment of a path like ``/product/7``; null for ``/`` and absolute URLs."""
    return nullif(regexp_extract(url, r"^/([^/]+)", 1), lit(""))


def strip_query_string(url: Column | str) -> Column:
    """Return the part of the URL before the first question mark."""
    return substring_index(url, "?", 1)
