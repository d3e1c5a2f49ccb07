"""Merge batches of new, late-arriving and corrected events into the event table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from shoptrail.incremental.keyed_table import KeyedTable
from shoptrail.operators.key_sets import KeySet, within_intervals
from shoptrail.operators.sessions import session_examples
from shoptrail.operators.users import user_profile
from shoptrail.schema import FEED_SCHEMA, UNKNOWN
from shoptrail.sources import files
from shoptrail.sources.workspace import cached, materialize, temporary_tables

# Subdirectory of the event table that holds the most recently staged change set.
_PENDING_CHANGE_DIR = "begun"

# Storage-only column: true for events known to have a null delivered_at, otherwise null or absent.
_UNDELIVERED = "_undelivered"


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed by event_seq, keeping the entire row with the latest delivered_at."""
    payload = struct(*[name for name in feed_df.columns if name != "event_seq"])
    return (
        feed_df.groupBy("event_seq")
        .agg(max_by(payload, "delivered_at").alias("version"))
        .select("event_seq", "version.*")
    )


def _filter_unseen_keys(feed_df: DataFrame, log_df: DataFrame, key: str) -> DataFrame:
    return KeySet(feed_df.select(key).dropna().distinct()).absent_from(log_df)


def build_new_session_examples(feed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Build examples for sessions that are in the feed but not in the log."""
    examples_df = session_examples(
        get_latest_versions(feed_df).where(isnotnull("session_id"))
    )
    return examples_df.join(
        _filter_unseen_keys(feed_df, log_df, "session_id"), "session_id"
    )


def build_new_user_profiles(feed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Build profiles for signed-in users who are not in the log, using only the feed's events."""
    profiles_df = user_profile(materialize(get_latest_versions(feed_df))).where(
        col("user_id") != UNKNOWN
    )
    return profiles_df.join(_filter_unseen_keys(feed_df, log_df, "user_id"), "user_id")


def to_feed_schema(log_df: DataFrame) -> DataFrame:
    """Convert a log to the feed schema with a null delivered_at, so any delivery supersedes it."""
    return log_df.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


class EventTable(KeyedTable):
    """Event log table whose data files flag events with a null delivered_at.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so the flag is needed to skip
    these events.
    """

    def delivery_times(self, key_filter: KeySet) -> DataFrame:
        """Return event_seq and delivered_at for the given keys, excluding undelivered events."""
        fields = [FEED_SCHEMA["event_seq"], FEED_SCHEMA["delivered_at"]]
        schema = StructType(fields).add(_UNDELIVERED, BooleanType())
        projected_table = KeyedTable(self.spark, self.path, schema, self.keys)
        return (
            projected_table.read(key_filter, isnull(_UNDELIVERED))
            .drop(_UNDELIVERED)
            .dropna()
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        undelivered_flag = when(isnull("delivered_at"), True)
        return super()._as_stored(df).withColumn(_UNDELIVERED, undelivered_flag)


def open_event_table(
    spark: SparkSession, path: str, history: DataFrame | None = None
) -> EventTable:
    """Open the event table, optionally using ``history`` as its base data without copying it."""
    initial_df = None if history is None else to_feed_schema(history)
    return EventTable(spark, path, FEED_SCHEMA, keys=["event_seq"], initial=initial_df)


@dataclass(frozen=True)
class ChangeSet:
    """The changes from one batch that produce the log's next ``version``.

    ``added`` holds the new event versions and ``removed`` the versions they replace. ``mentioned``
    holds every session ID in the batch, including those on stale rows.
    """

    version: int
    added: DataFrame
    removed: DataFrame
    mentioned: DataFrame
    log: KeyedTable

    @property
    def touched(self) -> DataFrame:
        """The union of the added and removed event versions."""
        return self.added.unionByName(self.removed)

    def events_after(self, sessions_df: DataFrame) -> DataFrame:
        """Return the events of the given sessions as they will be after the batch is committed.

        ``sessions_df`` has session_id, first_seq and last_seq. The last two bound the event_seq of
        the session's stored events and are null if it has none. Only those ranges are scanned.
        """
        in_seq_range = within_intervals(
            "event_seq", sessions_df.select("first_seq", "last_seq")
        )
        session_keys = KeySet(sessions_df.select("session_id"))
        stored_df = session_keys.keep(self.log.read().where(in_seq_range))
        unchanged_df = stored_df.join(
            self.removed.select("event_seq"), "event_seq", "left_anti"
        )
        return unchanged_df.unionByName(session_keys.keep(self.added))


type Follower = Callable[[ChangeSet], None]


def _compute_changes(
    batch_df: DataFrame, event_table: EventTable, followed: bool
) -> DataFrame:
    """Return a batch's added rows, removed rows and referenced sessions, tagged by ``role``.

    The last two are only needed to refresh derived tables. If ``followed`` is false, they are
    omitted and the lookup skips undelivered events, since any delivery supersedes them.
    """
    batch_keys = KeySet(batch_df.select("event_seq"))
    stored_df = (
        event_table.read(batch_keys)
        if followed
        else event_table.delivery_times(batch_keys)
    )
    updates_df = (
        get_latest_versions(batch_df)
        .join(
            stored_df.select("event_seq", struct("*").alias("stored")),
            "event_seq",
            "left",
        )
        .where("stored.delivered_at IS NULL OR delivered_at > stored.delivered_at")
    )
    if not followed:
        return updates_df.drop("stored").withColumn("role", lit("added"))
    added_row = struct(*FEED_SCHEMA.names).withField("role", lit("added"))
    removed_row = col("stored").withField("role", lit("removed"))
    batch_sessions_df = (
        batch_df.select("session_id", lit("mentioned").alias("role"))
        .dropna()
        .distinct()
    )
    changed_events_df = updates_df.select(
        inline(array_compact(array(added_row, removed_row)))
    )
    return changed_events_df.unionByName(batch_sessions_df, allowMissingColumns=True)


def _apply_changes(
    changes_df: DataFrame,
    version: int,
    event_table: KeyedTable,
    callbacks: Sequence[Follower],
) -> None:
    added_df, removed_df, batch_sessions_df = (
        changes_df.where(col("role") == role).drop("role")
        for role in ("added", "removed", "mentioned")
    )
    change_set = ChangeSet(
        version,
        added_df,
        removed_df,
        batch_sessions_df.select("session_id"),
        event_table,
    )
    for callback in callbacks:
        callback(change_set)
    event_table.upsert(added_df)


def _recover_pending_change(
    event_table: KeyedTable, callbacks: Sequence[Follower]
) -> None:
    """Replay the staged change set if it has not been committed to the event table."""
    spark = event_table.spark
    version = event_table.last_commit().version + 1
    if files.read_json_record(
        spark, f"{event_table.path}/{_PENDING_CHANGE_DIR}/_version.json"
    ) != {"version": version}:
        return
    schema = StructType([*FEED_SCHEMA]).add("role", StringType())
    with cached(
        spark.read.schema(schema).parquet(f"{event_table.path}/{_PENDING_CHANGE_DIR}")
    ) as changes_df:
        _apply_changes(changes_df, version, event_table, callbacks)


def apply_delivery(
    event_table: EventTable, batch_df: DataFrame, *callbacks: Follower
) -> None:
    """Upsert a batch, inserting new events and replacing those with a newer version.

    A batch with nothing newer than the stored data, such as a replay, writes nothing.
    ``callbacks`` refresh derived tables and run before the event table commits. If the job fails
    before that commit, the next call first replays the same change set to them.
    """
    with temporary_tables(event_table.spark):
        _recover_pending_change(event_table, callbacks)
        with cached(batch_df.select(*FEED_SCHEMA.names)) as cached_df:
            changes_df = materialize(
                _compute_changes(cached_df, event_table, followed=bool(callbacks))
            )
        if changes_df.where("role = 'added'").isEmpty():
            return
        if not callbacks:
            # A single commit is atomic, so the changes do not need to be staged for recovery.
            event_table.upsert(changes_df)
            return
        pending_path = f"{event_table.path}/{_PENDING_CHANGE_DIR}"
        version = event_table.last_commit().version + 1
        with cached(changes_df):
            changes_df.write.parquet(pending_path, "overwrite")
            files.write_json_record(
                event_table.spark, f"{pending_path}/_version.json", {"version": version}
            )
            _apply_changes(changes_df, version, event_table, callbacks)
