"""User acquisition and retention. A signed-in user has an id that is neither null nor 'unknown'."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from shoptrail.functions.numbers import percent
from shoptrail.functions.text import category, is_event
from shoptrail.operators.ordering import OrderedGroups, preceding_max
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import PURCHASE, TIME_ORDER_COLUMNS, UNKNOWN
from shoptrail.sources.workspace import materialize

# Referrer values that do not identify a traffic source.
_NON_REFERRAL_SOURCES = ("direct", UNKNOWN, "")

# Referrers are lowercased, so this label cannot collide with a real one.
UNATTRIBUTED = "Unattributed"

_VISIT_ORDER = ("started_at", "session_id")
_ATTRIBUTION_MODELS = ("first_touch", "last_touch", "last_referred_touch")


def user_retention(log: DataFrame) -> DataFrame:
    """Compute day-N retention of signed-in users, in cohorts by first-seen date.

    Both windows run over one row per calendar day, regardless of a user's event count.
    """
    active_days = (
        log.where((col("user_id") != UNKNOWN) & isnotnull("timestamp"))
        .select("user_id", to_date("timestamp").alias("day"))
        .distinct()
    )
    cohort_size = F.max("users").over(Window.partitionBy("cohort_date"))
    return (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_later"))
        .agg(count("*").alias("users"))
        .withColumn("retention_rate", percent("users", cohort_size))
    )


def referrer_attribution(log: DataFrame) -> DataFrame:
    """Count the purchases credited to each referrer under three attribution models.

    A visit is one user's events in a session and takes the referrer of its earliest event. Its
    purchases are attributed to the user's first visit (first_touch), the visit itself
    (last_touch), or the latest visit so far with a real referrer, if any (last_referred_touch).
    A session's anonymous events count as a separate user. Purchases with no session id or
    timestamp are reported as 'Unattributed', so each column sums to the total purchase count.
    """
    in_visit = isnotnull("session_id") & isnotnull("timestamp")
    visitor_id = when(
        col("user_id") != UNKNOWN, concat(lit("user "), "user_id")
    ).otherwise(concat(lit("guest "), "session_id"))
    visits = materialize(
        log.where(in_visit)
        .withColumn("user_id", visitor_id)
        .groupBy("user_id", "session_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            min_by(category("referrer"), struct(*TIME_ORDER_COLUMNS)).alias(
                "last_touch"
            ),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
    )
    first_visits = visits.groupBy("user_id").agg(
        min_by("last_touch", struct(*_VISIT_ORDER)).alias("first_touch")
    )
    has_referrer = ~col("last_touch").isin(*_NON_REFERRAL_SOURCES)
    referred_visit = when(has_referrer, struct(*_VISIT_ORDER, "last_touch"))
    latest_referrer = coalesce(
        referred_visit["last_touch"], "referred.last_touch", "last_touch"
    )
    hot_keys = HotKeys.find(visits, "user_id")
    converted_visits = (
        OrderedGroups.of(visits, hot_keys, _VISIT_ORDER)
        .look_back("referred", preceding_max(referred_visit))
        .rows()
        .where("purchases > 0")
        .withColumn("last_referred_touch", latest_referrer)
    )
    attribution_aggs = [
        expr(f"sum(if(model = '{name}', purchases, 0)) AS {name}")
        for name in _ATTRIBUTION_MODELS
    ]
    unattributed = log.where(~in_visit & is_event(PURCHASE)).select(
        lit(1).alias("purchases"),
        *(lit(UNATTRIBUTED).alias(name) for name in _ATTRIBUTION_MODELS),
    )
    return (
        hot_keys.join(converted_visits, first_visits)
        .select("purchases", *_ATTRIBUTION_MODELS)
        .union(unattributed)
        .unpivot("purchases", list(_ATTRIBUTION_MODELS), "model", "referrer")
        .groupBy("referrer")
        .agg(*attribution_aggs)
    )
