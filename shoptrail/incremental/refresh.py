"""Incrementally maintained tables whose refresh cost scales with the data a batch affects.

Each table stores additive aggregates. A refresh adds the new events and retracts the replaced ones.
Stored events are rescanned only for sessions whose aggregates may be inexact, such as after losing
their first or last event. Writes are tagged with the target log version, so replaying a change set
is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.text import user_id_or_unknown
from shoptrail.incremental.deliveries import ChangeSet
from shoptrail.incremental.keyed_table import KeyedTable
from shoptrail.operators.funnel import (
    STAGES,
    daily_funnel,
    period_funnel_schema,
    with_funnel_rate,
)
from shoptrail.operators.key_sets import KeySet
from shoptrail.operators.sessions import (
    ADDITIVE_AGG_COLUMNS,
    PARTIAL_AGG_SCHEMA,
    arrival_bound_aggs,
    merge_session_aggs,
    partial_session_aggs,
    summary_from_partial_aggs,
)
from shoptrail.operators.users import (
    ACTIVITY_KEYS,
    PROFILE_SCHEMA,
    profile_from_activity,
    user_activity,
)
from shoptrail.schema import build_schema
from shoptrail.sources import files
from shoptrail.sources.workspace import materialize

# Guard against floating-point cancellation: total_time is recomputed if a subtraction leaves less
# than this fraction of the amount subtracted.
_CANCELLATION_TOLERANCE = 1e-3


def _negate_columns(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({name: -col(name) for name in col_names})


def _materialize_key_set(keys_df: DataFrame) -> KeySet:
    """Materialize the distinct non-null keys, since a lookup reads them several times."""
    return KeySet(materialize(keys_df.dropna().distinct()))


class DerivedTable(ABC):
    """Materialized view that always matches a full rebuild from the current event log."""

    @abstractmethod
    def build(self, log_df: DataFrame) -> None:
        """Build and write the table from the full event log."""

    @abstractmethod
    def refresh(self, change_set: ChangeSet) -> None:
        """Update the affected rows. Pass this method as a callback to ``apply_delivery``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""


class SessionTable(DerivedTable):
    """Session summary table, with ``refreshed`` set on sessions affected by a batch."""

    def __init__(self, spark: SparkSession, path: str):
        extra_fields = build_schema(
            first_seq=LongType(), last_seq=LongType(), refreshed=IntegerType()
        )
        self.table = KeyedTable(
            spark,
            path,
            StructType([*PARTIAL_AGG_SCHEMA, *extra_fields]),
            ["session_id"],
        )

    @staticmethod
    def _sums(events_df: DataFrame) -> DataFrame:
        session_events_df = events_df.where(isnotnull("session_id"))
        return session_events_df.groupBy("session_id").agg(
            *partial_session_aggs(), *arrival_bound_aggs()
        )

    def build(self, log_df: DataFrame) -> None:
        self.table.overwrite(self._sums(log_df).withColumn("refreshed", lit(0)))

    def _adjusted(self, change_set: ChangeSet, stored_df: DataFrame) -> DataFrame:
        """Apply changes to the stored aggregates, setting ``recount`` where they may be inexact."""
        retractions_df = _negate_columns(
            self._sums(change_set.removed), *ADDITIVE_AGG_COLUMNS
        ).selectExpr(
            "*",
            "session_start AS lost_start",
            "session_end AS lost_end",
            "total_time AS lost_time",
        )
        additions_df = self._sums(change_set.added).selectExpr(
            "*", "session_start AS new_start", "session_end AS new_end"
        )
        needs_recompute = expr(
            "lost_start = session_start AND NOT new_start <=> session_start "
            "OR lost_end = session_end AND NOT new_end <=> session_end OR lost_time <> 0 AND "
            f"(isnan(total_time) OR abs(total_time) < {_CANCELLATION_TOLERANCE} * abs(lost_time))"
        )
        max_cols = (
            "last_seq",
            "lost_start",
            "lost_end",
            "lost_time",
            "new_start",
            "new_end",
        )
        return (
            stored_df.drop("refreshed")
            .unionByName(additions_df, allowMissingColumns=True)
            .unionByName(retractions_df, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                *merge_session_aggs(),
                F.min("first_seq").alias("first_seq"),
                *(F.max(name).alias(name) for name in max_cols),
            )
            .withColumn(
                "recount",
                (col("session_event_count") > 0) & needs_recompute.eqNullSafe(True),
            )
        )

    def refresh(
        self, change_set: ChangeSet, affected_keys: KeySet | None = None
    ) -> None:
        """Refresh the affected sessions. Pass ``affected_keys`` if they are already known."""
        if self.table.last_commit().covers(change_set.version):
            return
        if affected_keys is None:
            affected_keys = _materialize_key_set(
                change_set.mentioned.union(change_set.removed.select("session_id"))
            )
        adjusted_df = materialize(
            self._adjusted(change_set, self.table.read(affected_keys))
        )
        inexact_df = materialize(adjusted_df.where("recount"))
        aggregates_df = self._sums(change_set.events_after(inexact_df))
        recomputed_df = inexact_df.select("session_id").join(
            aggregates_df, "session_id", "left"
        )
        updates_df = (
            adjusted_df.where("NOT recount")
            .select(recomputed_df.columns)
            .union(recomputed_df)
        )
        is_empty = zeroifnull("session_event_count") <= 0
        self.table.merge(
            updates_df.withColumn("refreshed", lit(1)), is_empty, change_set.version
        )

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        return summary_from_partial_aggs(self.table.read(key_filter), "refreshed")


class ProfileTable(DerivedTable):
    """User profile table. A changed event affects every user in its old and new sessions.

    Profiles are recomputed from two auxiliary aggregate tables rather than from raw events.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_types = dict.fromkeys(ACTIVITY_KEYS, StringType())
        activity_schema = build_schema(
            **key_types, in_session=BooleanType(), weight=LongType()
        )
        self.table = KeyedTable(spark, path, PROFILE_SCHEMA, ["user_id"])
        self.activity = KeyedTable(
            spark, f"{path}_activity", activity_schema, activity_schema.names[:-1]
        )
        self.sessions = SessionTable(spark, f"{path}_sessions")

    @staticmethod
    def _count(events_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate user activity into the storage schema, which has no null keys."""
        counts_df = user_activity(events_df, *extra_aggs).withColumn(
            "in_session", isnotnull("session_id")
        )
        return counts_df.fillna("", ["session_id"])

    @staticmethod
    def _with_null_sessions(stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn(
            "session_id", when(col("in_session"), col("session_id"))
        )

    def _read_activity(self, key_filter: KeySet | None = None) -> DataFrame:
        return self._with_null_sessions(self.activity.read(key_filter))

    def build(self, log_df: DataFrame) -> None:
        run_concurrently(
            self.table.spark,
            lambda: self.sessions.build(log_df),
            lambda: self.activity.overwrite(self._count(log_df)),
        )
        self.table.overwrite(
            profile_from_activity(self._read_activity(), self.sessions.read())
        )

    def _refresh_activity(
        self, change_set: ChangeSet, affected_users_df: DataFrame
    ) -> DataFrame:
        """Merge the changed counts and return the full updated activity of the affected users."""
        stored_df = self._read_activity(KeySet(affected_users_df))
        if self.activity.last_commit().covers(change_set.version):
            return materialize(stored_df)
        combined_df = (
            change_set.added.withColumn("move", lit(1))
            .unionByName(change_set.removed.withColumn("move", lit(-1)))
            .unionByName(stored_df, allowMissingColumns=True)
        )
        total_weight = F.sum(coalesce("move", "weight"))
        has_changes = bool_or(isnotnull("move"))
        counts_df = self._count(
            combined_df, total_weight.alias("total"), has_changes.alias("moved")
        )
        totals_df = materialize(
            counts_df.drop("weight").withColumnRenamed("total", "weight")
        )
        self.activity.merge(
            totals_df.where("moved"), col("weight") == 0, change_set.version
        )
        return self._with_null_sessions(totals_df.where("weight <> 0"))

    def refresh(self, change_set: ChangeSet) -> None:
        session_keys = _materialize_key_set(change_set.touched.select("session_id"))
        # Users added to or removed from a session are in the change set, so the pre-refresh
        # activity is enough to find the session's other users.
        session_users_df = self.activity.read(session_keys).where("in_session")
        user_ids_df = change_set.touched.select(user_id_or_unknown()).union(
            session_users_df.select("user_id")
        )
        affected_users_df = materialize(user_ids_df.distinct())
        _, activity_df = run_concurrently(
            self.table.spark,
            lambda: self.sessions.refresh(change_set, session_keys),
            lambda: self._refresh_activity(change_set, affected_users_df),
        )
        sessions_df = self.sessions.read(
            _materialize_key_set(activity_df.select("session_id"))
        )
        self.table.upsert(
            profile_from_activity(activity_df, sessions_df), stale=affected_users_df
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyFunnelTable(DerivedTable):
    """Daily funnel stored as date-partitioned Parquet. A refresh overwrites affected partitions.

    Each row also stores the date's total event count in ``events``. A date with no remaining
    events keeps its partition, with a count of 0.
    """

    _COUNTS = (*(stage.column for stage in STAGES), "events")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @staticmethod
    def _counts(events_df: DataFrame) -> DataFrame:
        return daily_funnel(events_df, count("*").alias("events"))

    def _rows_at(self, path: str) -> DataFrame:
        schema = period_funnel_schema("event_date", DateType()).add(
            "events", LongType()
        )
        return self.spark.read.schema(schema).parquet(path).select(schema.names)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.partitionBy("event_date").option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(self.path, "overwrite")

    def build(self, log_df: DataFrame) -> None:
        self._overwrite(self._counts(log_df), "static")

    def refresh(self, change_set: ChangeSet) -> None:
        # Stage the new rows first so that a failure during the partition overwrite loses no counts.
        staging_path = f"{self.path}_staged"
        version_marker = {"version": change_set.version}
        if (
            files.read_json_record(self.spark, f"{staging_path}/_version.json")
            != version_marker
        ):
            retractions_df = _negate_columns(
                self._counts(change_set.removed), *self._COUNTS
            )
            deltas_df = materialize(
                self._counts(change_set.added).union(retractions_df)
            )
            stored_df = self._rows_at(self.path).join(
                deltas_df, "event_date", "left_semi"
            )
            sum_aggs = (F.sum(name).alias(name) for name in self._COUNTS)
            totals_df = (
                deltas_df.unionByName(stored_df).groupBy("event_date").agg(*sum_aggs)
            )
            with_funnel_rate(totals_df).write.parquet(staging_path, "overwrite")
            files.write_json_record(
                self.spark, f"{staging_path}/_version.json", version_marker
            )
        self._overwrite(self._rows_at(staging_path), "dynamic")

    def read(self) -> DataFrame:
        return self._rows_at(self.path).where("events > 0").drop("events")
