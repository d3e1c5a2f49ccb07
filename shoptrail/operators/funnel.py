"""Conversion funnels from page view to purchase: by event, by visitor and by ordered session."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    getbit,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from shoptrail.functions.numbers import percent
from shoptrail.functions.text import is_event, user_id_or_unknown
from shoptrail.functions.times import truncate_to_hour, seconds_between
from shoptrail.operators.ordering import OrderedGroups, preceding_max
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import (
    ADD_TO_CART,
    CLICK,
    PAGE_VIEW,
    PURCHASE,
    TIME_ORDER_COLUMNS,
    build_schema,
)
from shoptrail.sources.workspace import materialize


class Stage(NamedTuple):
    """A funnel stage. ``column`` names its count column in wide-format output."""

    order: int
    label: str
    event_type: str
    column: str


# The four stages of the funnel, from first to last.
STAGES = (
    Stage(1, "Page Views", PAGE_VIEW, "page_views"),
    Stage(2, "Clicks", CLICK, "click_events"),
    Stage(3, "Add to Cart", ADD_TO_CART, "cart_adds"),
    Stage(4, "Purchase", PURCHASE, "purchases"),
)
_FIRST, _LAST = STAGES[0], STAGES[-1]


def _stage_count_aggs() -> list[Column]:
    return [
        count_if(is_event(stage.event_type)).alias(stage.column) for stage in STAGES
    ]


def _stage_order() -> Column:
    """Return an event's 1-based stage index, or 0 for events outside the funnel."""
    event_types = lit([stage.event_type for stage in STAGES])
    return array_position(event_types, lower("event_type")).cast("int")


def _explode_records(records: Iterable[dict[str, Column | int | str]]) -> Column:
    """Build a generator expression that explodes a wide row into one row per record."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def _unpivot_stage_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot stage counts into one row per stage, with conversion rate and drop-off."""
    next_counts = [col(stage.column) for stage in STAGES[1:]] + [lit(None)]
    records = [
        {
            "stage_order": stage.order,
            "stage": stage.label,
            "event_count": col(stage.column),
            "conversion_rate": percent(stage.column, _FIRST.column),
            "dropoff": col(stage.column) - next_count,
        }
        for stage, next_count in zip(STAGES, next_counts, strict=True)
    ]
    return counts.select(*keys, _explode_records(records))


def conversion_funnel(log: DataFrame) -> DataFrame:
    """Return events per stage as a percentage of page views. Ignores order, so can exceed 100."""
    return _unpivot_stage_counts(log.agg(*_stage_count_aggs())).drop("dropoff")


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Compute the drop-off between adjacent stages of a ``conversion_funnel``. May be negative."""
    counts = funnel.agg(
        *[
            F.max(when(col("stage_order") == stage.order, col("event_count"))).alias(
                stage.column
            )
            for stage in STAGES
        ]
    )
    records = [
        {
            "step": stage.order,
            "from_stage": stage.label,
            "to_stage": next_stage.label,
            "from_count": col(stage.column),
            "to_count": col(next_stage.column),
            "dropoff": col(stage.column) - col(next_stage.column),
        }
        for stage, next_stage in pairwise(STAGES)
    ]
    return counts.select(_explode_records(records))


def funnel_by_segment(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the event funnel per segment, pre-aggregating by user before the join."""
    counts = (
        log.groupBy(user_id_or_unknown())
        .agg(*_stage_count_aggs())
        .join(segments, "user_id")
        .groupBy("cluster")
        .agg(*[F.sum(stage.column).alias(stage.column) for stage in STAGES])
    )
    return _unpivot_stage_counts(counts, "cluster")


def period_funnel_schema(period_column: str, period_type: DataType) -> StructType:
    """Build the schema of a daily or hourly funnel with the given period column."""
    count_fields = {stage.column: LongType() for stage in STAGES}
    return build_schema(
        **{period_column: period_type}, **count_fields, conversion_rate=DoubleType()
    )


def with_funnel_rate(counts: DataFrame) -> DataFrame:
    """Add conversion_rate, purchases as a percentage of page views, to stage counts."""
    return counts.withColumn("conversion_rate", percent(_LAST.column, _FIRST.column))


def _aggregate_funnel_by_period(
    log: DataFrame, period: Column, *extra: Column
) -> DataFrame:
    timestamped_events = log.where(isnotnull("timestamp"))
    return with_funnel_rate(
        timestamped_events.groupBy(period).agg(*_stage_count_aggs(), *extra)
    )


def daily_funnel(log: DataFrame, *extra: Column) -> DataFrame:
    """Compute stage counts, any extra aggregates and the conversion rate per date."""
    return _aggregate_funnel_by_period(
        log, to_date("timestamp").alias("event_date"), *extra
    )


def hourly_funnel(log: DataFrame) -> DataFrame:
    """Compute stage counts and the conversion rate per hour. Supports streaming input."""
    return _aggregate_funnel_by_period(
        log, truncate_to_hour("timestamp").alias("window_start")
    )


def visitor_funnel(log: DataFrame) -> DataFrame:
    """Count exact distinct users and sessions per stage, with percentages of the first stage.

    Each id is shuffled once, with a bitmask of the stages it reached.
    """
    stage_masks = (
        log.select("user_id", "session_id", _stage_order().alias("stage_order"))
        .where("stage_order > 0")
        .unpivot("stage_order", ["user_id", "session_id"], "kind", "id")
        .where(isnotnull("id"))
        .groupBy((col("kind") == "user_id").alias("is_user"), "id")
        .agg(expr("bit_or(shiftleft(1, stage_order))").alias("stages"))
    )
    is_user = col("is_user")
    aggs = []
    for stage in STAGES:
        reached_stage = getbit("stages", lit(stage.order)) == 1
        aggs.append(count_if(reached_stage & is_user).alias(f"users_{stage.order}"))
        aggs.append(count_if(reached_stage & ~is_user).alias(f"sessions_{stage.order}"))
    records = [
        {
            "stage_order": stage.order,
            "stage": stage.label,
            "users": col(f"users_{stage.order}"),
            "sessions": col(f"sessions_{stage.order}"),
            "user_rate": percent(f"users_{stage.order}", "users_1"),
            "session_rate": percent(f"sessions_{stage.order}", "sessions_1"),
        }
        for stage in STAGES
    ]
    return stage_masks.agg(*aggs).select(_explode_records(records))


def _stage_arrival_times(log: DataFrame) -> DataFrame:
    """Return when each session first reached each stage in order, with one column per stage."""
    events = log.dropna(subset=["session_id", "timestamp"]).select(
        "session_id", *TIME_ORDER_COLUMNS, _stage_order().alias("stage_order")
    )
    # Page views make up most of the log, and only the first one per session is needed.
    first_views = (
        events.where("stage_order = 1")
        .groupBy("session_id")
        .agg(F.min(struct(*TIME_ORDER_COLUMNS, "stage_order")).alias("first"))
        .select("session_id", "first.*")
    )
    later_stages = events.where("stage_order > 1")
    funnel_events = first_views.unionByName(later_stages)
    hot_keys = HotKeys.find(later_stages, "session_id")
    # Materialize when there are hot keys, because slicing them scans the input several times.
    steps = OrderedGroups.of(
        materialize(funnel_events) if hot_keys else funnel_events,
        hot_keys,
        TIME_ORDER_COLUMNS,
    )
    for prev_stage, stage in pairwise(STAGES):
        steps = steps.look_back(
            "ready", preceding_max(col("stage_order") == prev_stage.order)
        )
        steps = steps.where((col("stage_order") != stage.order) | col("ready"))
    stage_time_aggs = [
        F.min(when(col("stage_order") == stage.order, col("timestamp"))).alias(
            stage.column
        )
        for stage in STAGES
    ]
    return steps.rows().groupBy("session_id").agg(*stage_time_aggs)


def ordered_session_funnel(log: DataFrame) -> DataFrame:
    """Count sessions that reach each stage in order, with their mean time from the first stage."""
    aggs = []
    for stage in STAGES:
        aggs.append(count(stage.column).alias(f"sessions_{stage.order}"))
        elapsed = seconds_between(_FIRST.column, stage.column)
        aggs.append(avg(elapsed).alias(f"seconds_{stage.order}"))
    records = [
        {
            "stage_order": stage.order,
            "stage": stage.label,
            "sessions": col(f"sessions_{stage.order}"),
            "conversion_rate": percent(f"sessions_{stage.order}", "sessions_1"),
            "avg_seconds": col(f"seconds_{stage.order}"),
        }
        for stage in STAGES
    ]
    return _stage_arrival_times(log).agg(*aggs).select(_explode_records(records))
