"""Schemas and constants for the click log and its auxiliary tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Placeholder for missing string values in a cleaned log.
UNKNOWN = "unknown"

# Recognized event types, in lowercase.
PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"

# Categorical columns, whose values are compared case-insensitively.
CATEGORY_COLUMNS = ("page_category", "event_type", "device_type", "referrer", "browser")

# Events are ordered by timestamp, with arrival order as the tiebreaker.
TIME_ORDER_COLUMNS = ("timestamp", "event_seq")


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LOG_SCHEMA = build_schema(
    event_seq=LongType(),
    user_id=StringType(),
    session_id=StringType(),
    timestamp=TimestampNTZType(),
    page_category=StringType(),
    page_url=StringType(),
    event_type=StringType(),
    device_type=StringType(),
    referrer=StringType(),
    time_spent=DoubleType(),
    ip_address=StringType(),
    browser=StringType(),
)


def select_log_schema(*names: str) -> StructType:
    """Return the log schema restricted to the given columns."""
    return StructType([LOG_SCHEMA[name] for name in names])


# A feed can contain multiple versions of an event; the latest delivery per event_seq is current.
FEED_SCHEMA = StructType([*LOG_SCHEMA, StructField("delivered_at", TimestampNTZType())])

EXPORT_LINES_SCHEMA = build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)

SEGMENTS_SCHEMA = build_schema(user_id=StringType(), cluster=LongType())

SEGMENT_NAMES_SCHEMA = build_schema(
    row_no=LongType(), cluster_id=LongType(), cluster_name=StringType()
)

FACTORS_SCHEMA = build_schema(
    row_no=LongType(), feature=StringType(), importance=DoubleType()
)
