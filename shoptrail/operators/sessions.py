"""Session-level metrics. A session consists of all events that share a non-null session_id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from shoptrail.functions.numbers import flag, nan_to_null
from shoptrail.functions.text import (
    category,
    is_event,
    user_id_or_unknown,
    null_to_unknown,
)
from shoptrail.functions.times import is_weekend, seconds_between
from shoptrail.schema import (
    ADD_TO_CART,
    CLICK,
    PAGE_VIEW,
    PURCHASE,
    TIME_ORDER_COLUMNS,
    build_schema,
)

SESSION_SCHEMA = build_schema(
    session_id=StringType(),
    session_event_count=LongType(),
    pageview_count=LongType(),
    click_count=LongType(),
    add_to_cart_count=LongType(),
    purchase_count=LongType(),
    avg_time_spent=DoubleType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    session_duration_minutes=DoubleType(),
)
SESSION_METRICS = tuple(SESSION_SCHEMA.names[1:])

# Partial aggregates for session metrics. Most are additive, so events can be retracted from them.
PARTIAL_AGG_SCHEMA = build_schema(
    session_id=StringType(),
    **{name: LongType() for name in SESSION_METRICS if name.endswith("_count")},
    timed_events=LongType(),
    total_time=DoubleType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
)
ADDITIVE_AGG_COLUMNS = tuple(PARTIAL_AGG_SCHEMA.names[1:-2])

# Features for conversion prediction. Purchase counts are excluded to avoid label leakage.
EXAMPLE_NUMERIC_COLUMNS = (
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "session_duration_minutes",
    "avg_time_spent",
    "is_weekend",
    "hour",
    "is_returning_user",
)
EXAMPLE_CATEGORICAL_COLUMNS = ("device_type", "referrer", "page_category")
_EXAMPLE_COLUMNS = (
    "session_id",
    "user_id",
    *EXAMPLE_NUMERIC_COLUMNS,
    *EXAMPLE_CATEGORICAL_COLUMNS,
    "converted",
)

_EVENT_TYPE_BY_COUNT_COLUMN = {
    "pageview_count": PAGE_VIEW,
    "click_count": CLICK,
    "add_to_cart_count": ADD_TO_CART,
    "purchase_count": PURCHASE,
}


def is_bounced() -> Column:
    """Check whether a session has exactly one page view, regardless of other events."""
    return col("pageview_count") == 1


def is_converted() -> Column:
    """Check whether a session has a purchase."""
    return col("purchase_count") > 0


def has_multiple_events() -> Column:
    """Check whether a session has more than one event. This alone defines is_returning_user."""
    return col("session_event_count") > 1


def first_by_arrival(*columns: Column | str) -> Column:
    """Aggregate to a struct of the first ingested row's columns, preserving nulls."""
    return min_by(struct(*columns), "event_seq")


def _event_count_aggs() -> list[Column]:
    return [
        count("session_id").alias("session_event_count"),
        *(
            count_if(is_event(event_type)).alias(name)
            for name, event_type in _EVENT_TYPE_BY_COUNT_COLUMN.items()
        ),
    ]


def _with_duration(sessions: DataFrame) -> DataFrame:
    minutes = seconds_between("session_start", "session_end") / 60
    return sessions.withColumn("session_duration_minutes", minutes)


def _aggregate_session_metrics(
    events: DataFrame, key: Column | str, *extra: Column
) -> DataFrame:
    metrics = events.groupBy(key).agg(
        *_event_count_aggs(),
        avg(nan_to_null("time_spent")).alias("avg_time_spent"),
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        *extra,
    )
    return _with_duration(metrics)


def partial_session_aggs() -> list[Column]:
    """Build mergeable partial aggregates over a subset of a session's events."""
    return [
        *_event_count_aggs(),
        count(nan_to_null("time_spent")).alias("timed_events"),
        zeroifnull(F.sum(nan_to_null("time_spent"))).alias("total_time"),
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
    ]


def arrival_bound_aggs() -> list[Column]:
    """Build min and max event_seq aggregates that locate a session's events in the log."""
    return [F.min("event_seq").alias("first_seq"), F.max("event_seq").alias("last_seq")]


def merge_session_aggs() -> list[Column]:
    """Build aggregates that merge rows produced by ``partial_session_aggs``."""
    return [
        *(F.sum(name).alias(name) for name in ADDITIVE_AGG_COLUMNS),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]


def summary_from_partial_aggs(
    partial_aggs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Derive ``session_summary`` output from one row of partial aggregates per session."""
    avg_time_spent = try_divide("total_time", "timed_events")
    metrics = _with_duration(partial_aggs).withColumn("avg_time_spent", avg_time_spent)
    return metrics.select(*SESSION_SCHEMA.names, *extra_columns)


def session_summary(log: DataFrame, *extra: Column) -> DataFrame:
    """Compute counts, mean time spent, start, end and duration per session. Supports streaming.

    ``extra`` aggregates are computed in the same pass. All use map-side partial aggregation,
    so large sessions cause no skew, and Spark prunes the metrics that a caller does not use.
    """
    return _aggregate_session_metrics(
        log.where(isnotnull("session_id")), "session_id", *extra
    )


def converted_sessions(log: DataFrame) -> DataFrame:
    """Return the sessions that have a purchase, with ``converted`` set to 1."""
    purchases = log.where(is_event(PURCHASE)).select("session_id").dropna()
    return purchases.distinct().withColumn("converted", lit(1))


def session_examples(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a labelled row per session, plus any metrics or arrival bounds in ``extra_columns``.

    User, time of day and categories come from the session's first ingested event. Events without
    a session id are grouped under 'unknown' but have no metrics, exactly as in enriched events.
    """
    in_session = isnotnull("session_id")
    type_index = array_position(
        lit(list(_EVENT_TYPE_BY_COUNT_COLUMN.values())), lower("event_type")
    )
    # Each task sorts its events to find first rows, so project only the required columns, once each.
    # Avoid count_if, which would add a column per condition to the sorted rows.
    events = log.select(
        null_to_unknown("session_id").alias("session_id"),
        when(in_session, zeroifnull(type_index)).alias("type_number"),
        *(
            "event_seq",
            "timestamp",
            "time_spent",
            "user_id",
            *EXAMPLE_CATEGORICAL_COLUMNS,
        ),
    )
    include_in_metrics = isnotnull("type_number")
    first_event = first_by_arrival(
        include_in_metrics.alias("in_session"),
        "user_id",
        "timestamp",
        *EXAMPLE_CATEGORICAL_COLUMNS,
    )
    sessions = events.groupBy("session_id").agg(
        count("type_number").alias("session_event_count"),
        *(
            count(when(col("type_number") == index, 1)).alias(name)
            for index, name in enumerate(_EVENT_TYPE_BY_COUNT_COLUMN, start=1)
        ),
        avg(when(include_in_metrics, nan_to_null("time_spent"))).alias(
            "avg_time_spent"
        ),
        F.min(when(include_in_metrics, col("timestamp"))).alias("session_start"),
        F.max(when(include_in_metrics, col("timestamp"))).alias("session_end"),
        first_event.alias("first"),
        *arrival_bound_aggs(),
    )
    return (
        _with_duration(sessions)
        .select("*", "first.*")
        .withColumns(
            {name: when(col("in_session"), col(name)) for name in SESSION_METRICS}
        )
        .withColumns(
            {
                "user_id": user_id_or_unknown(),
                "is_weekend": is_weekend("timestamp"),
                "hour": hour("timestamp"),
                "is_returning_user": flag(has_multiple_events()),
                "converted": flag(is_converted()),
                **{name: category(name) for name in EXAMPLE_CATEGORICAL_COLUMNS},
            }
        )
        .select(*_EXAMPLE_COLUMNS, *extra_columns)
        .fillna(0)
    )


def session_examples_from_enriched(events: DataFrame) -> DataFrame:
    """Derive ``session_examples`` output from events already enriched with session metrics."""
    first_event = first_by_arrival(*_EXAMPLE_COLUMNS[1:])
    labelled = events.withColumn("converted", flag(is_converted()))
    return (
        labelled.groupBy("session_id")
        .agg(first_event.alias("first"))
        .select("session_id", "first.*")
    )


def early_session_examples(log: DataFrame, num_events: int = 3) -> DataFrame:
    """Build examples from each session's first ``num_events`` events, labelled by later conversion.

    Sessions that are shorter, or that convert within those events, are excluded. Spark applies
    the rank limit before and after the shuffle, so each task shuffles only a session's first rows.
    """
    valid_events = log.dropna(subset=["session_id", "timestamp"])
    window = Window.partitionBy("session_id").orderBy(*TIME_ORDER_COLUMNS)
    early_events = valid_events.withColumn("step", row_number().over(window)).where(
        col("step") <= num_events
    )
    return (
        session_examples(early_events, "session_event_count")
        .where((col("session_event_count") == num_events) & (col("converted") == 0))
        .drop("session_event_count", "converted")
        .join(converted_sessions(valid_events), "session_id", "left")
        .fillna(0, ["converted"])
    )
