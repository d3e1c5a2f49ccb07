"""Tests that out-of-order, replayed or interrupted deliveries match a full rebuild."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, expr, lit, localtimestamp

from shoptrail.incremental.deliveries import (
    apply_delivery,
    open_event_table,
    to_feed_schema,
)
from shoptrail.incremental.keyed_table import KeyedTable
from shoptrail.incremental.refresh import DailyFunnelTable, ProfileTable, SessionTable
from shoptrail.operators.funnel import daily_funnel
from shoptrail.operators.sessions import session_summary
from shoptrail.operators.users import user_profile
from shoptrail.queries import deliveries
from shoptrail.schema import FEED_SCHEMA
from shoptrail.settings import BROADCAST_KEY_BYTES, session_settings
from shoptrail.sources.tables import load, write_table
from shoptrail.streaming.replay import split_into_ordered_batches
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    minutes_after_noon,
    capture_shuffle_bytes,
    executed_plans,
    get_file_mtimes,
    make_log,
    capture_records_read,
    collect_sorted_rows,
    run_sql,
)

MINUTES_PER_DAY = 24 * 60


def stop(_change):
    raise RuntimeError("power cut")


def test_batches_out_of_order_interrupted_and_replayed(spark, awkward_dir, out):
    log = load(spark, awkward_dir, "click_log")
    early_batch, late_batch = split_into_ordered_batches(
        load(spark, awkward_dir, "click_feed"), "delivered_at", 2
    )
    events = open_event_table(spark, out.table("log"), history=log)
    sessions = SessionTable(spark, out.table("sessions"))
    sessions.build(log)

    with pytest.raises(RuntimeError, match="power cut"):
        apply_delivery(events, late_batch, sessions.refresh, stop)
    assert_rows_equal(events.read().drop("delivered_at"), log)
    for batch in (late_batch, early_batch):
        apply_delivery(events, batch, sessions.refresh)
    assert_rows_equal(
        events.read(), run_sql(awkward_dir, deliveries.CURRENT_LOG_SQL).fetchall()
    )
    assert_rows_equal(
        sessions.read(),
        run_sql(awkward_dir, deliveries.REFRESHED_SESSIONS_SQL).fetchall(),
    )

    mtimes_before = get_file_mtimes(out.root)
    for batch in (early_batch, late_batch):
        apply_delivery(events, batch, sessions.refresh)
    assert get_file_mtimes(out.root) == mtimes_before


@pytest.fixture
def log(spark):
    """Return a log with one click event per day."""
    visits = [("ann", "shared"), ("bob", "shared"), ("bob", "own"), ("cy", "other")]
    events = [
        {
            "user_id": user,
            "session_id": session,
            "timestamp": minutes_after_noon(day * MINUTES_PER_DAY),
            "event_type": "click",
        }
        for day, (user, session) in enumerate(visits)
    ]
    return make_log(spark, events)


@pytest.fixture
def correction(spark):
    """Return a batch that moves the first event to a different user, session and date."""
    updated_event = {
        "user_id": "dee",
        "session_id": "d",
        "timestamp": minutes_after_noon(MINUTES_PER_DAY),
        "event_type": "page_view",
    }
    return make_log(
        spark,
        [updated_event | {"delivered_at": minutes_after_noon(9 * MINUTES_PER_DAY)}],
        FEED_SCHEMA,
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_upsert_without_downstream_tables_does_not_scan_undelivered_events(
    spark, out, settings
):
    num_rows = 10_000
    ids_df = spark.range(num_rows).toDF("event_seq")
    log = to_feed_schema(
        make_log(spark, []).unionByName(ids_df, allowMissingColumns=True)
    )
    sparse_updates = [
        {"event_seq": seq, "delivered_at": minutes_after_noon(0)}
        for seq in range(0, num_rows, 100)
    ]
    events = open_event_table(spark, out.table("log"))
    events.overwrite(log)
    with session_settings(spark, settings), capture_records_read(spark) as records_read:
        apply_delivery(events, make_log(spark, sparse_updates, FEED_SCHEMA))
    assert sum(records_read) < num_rows / 10 and not Path(events.path, "begun").exists()
    assert events.read().columns == FEED_SCHEMA.names
    assert collect_sorted_rows(
        events.read().agg(count("*"), count("delivered_at"))
    ) == [(num_rows, 100)]


@pytest.mark.parametrize(("flagged", "compact_after"), [(True, 1), (False, 24)])
def test_upsert_without_downstream_tables_applies_only_newer_versions(
    spark, out, flagged, compact_after
):
    def make_feed(*rows):
        columns = "event_seq", "user_id", "delivered_at"
        return make_log(spark, [dict(zip(columns, row)) for row in rows], FEED_SCHEMA)

    events = replace(
        open_event_table(spark, out.table("log")), compact_after=compact_after
    )
    writer = (
        events if flagged else KeyedTable(spark, events.path, FEED_SCHEMA, events.keys)
    )
    unchanged_rows = [
        (2, "stored", minutes_after_noon(5)),
        (3, "twin", None),
        (3, "twin", None),
        (None, "no id", None),
    ]
    writer.overwrite(make_feed((1, "old", None), (1, "older", None), *unchanged_rows))
    late_batch = make_feed(
        (1, None, minutes_after_noon(3)),
        (1, None, minutes_after_noon(3)),
        (2, "outdated", minutes_after_noon(3)),
        (4, "", minutes_after_noon(3)),
    )
    early_batch = make_feed(
        (1, "outdated", minutes_after_noon(1)),
        (4, "outdated", minutes_after_noon(1)),
        (5, "new", minutes_after_noon(1)),
    )
    for batch in (late_batch, early_batch):
        apply_delivery(events, batch)
    assert_rows_equal(
        events.read(),
        make_feed(
            (1, None, minutes_after_noon(3)),
            (4, "", minutes_after_noon(3)),
            (5, "new", minutes_after_noon(1)),
            *unchanged_rows,
        ),
    )

    mtimes_before = get_file_mtimes(out.root)
    for batch in (early_batch.union(late_batch), make_feed()):
        apply_delivery(events, batch)
    assert get_file_mtimes(out.root) == mtimes_before


def test_stored_events_are_sorted_and_flagged(spark, out):
    rows = [
        {"event_seq": 3},
        {"event_seq": 1},
        {"event_seq": 2, "delivered_at": minutes_after_noon(0)},
    ]
    open_event_table(spark, out.table("log")).overwrite(
        make_log(spark, rows, FEED_SCHEMA).coalesce(1)
    )
    stored_df = spark.read.parquet(out.table("log/version=1")).select(
        "event_seq", "_undelivered"
    )
    assert stored_df.collect() == [(1, True), (2, None), (3, True)]


def test_refresh_rewrites_only_users_of_affected_sessions(spark, log, correction, out):
    events = open_event_table(spark, out.table("log"), history=log)
    profiles = ProfileTable(spark, out.table("profiles"))
    profiles.build(log)
    apply_delivery(events, correction, profiles.refresh)
    assert_rows_equal(profiles.read(), user_profile(events.read()))
    written_df = spark.read.parquet(out.table("profiles/version=2"))
    assert collect_sorted_rows(written_df, "user_id") == [("ann",), ("bob",), ("dee",)]
    assert collect_sorted_rows(written_df.where("_deleted"), "user_id") == [("ann",)]


def test_refresh_does_not_rescan_written_counts_or_change_set(
    spark, log, correction, out
):
    events = open_event_table(spark, out.table("log"), history=log)
    profiles = ProfileTable(spark, out.table("profiles"))
    profiles.build(log)
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with session_settings(spark, full_paths_conf), executed_plans(spark) as plans:
        apply_delivery(events, correction, profiles.refresh)
    scans = [" ".join(re.findall(r"Location: .*", plan)) for plan in plans]
    assert sum("profiles_activity" in scan for scan in scans) == 2
    assert not any(
        "activity/version=2" in scan or "log/begun" in scan for scan in scans
    )


def test_profile_refresh_handles_null_empty_and_duplicate_ids(spark, out):
    ids = [
        (user, session)
        for user in (None, "", "unknown", "ann")
        for session in (None, "", "s")
    ]
    visits = [{"user_id": u, "session_id": s, "device_type": "İΣ"} for u, s in ids]
    log = make_log(spark, [*visits, {"user_id": "bob", "session_id": "emptied"}])
    updates = {
        1: {"session_id": ""},
        5: {"user_id": "ann"},
        13: {},
        99: {"session_id": "unknown"},
    }
    feed = [
        {"event_seq": seq, "delivered_at": minutes_after_noon(0), **row}
        for seq, row in updates.items()
    ]
    events = open_event_table(spark, out.table("log"), history=log)
    profiles = ProfileTable(spark, out.table("profiles"))
    profiles.build(log)
    apply_delivery(events, make_log(spark, 2 * feed, FEED_SCHEMA), profiles.refresh)
    assert_rows_equal(profiles.read(), user_profile(events.read()))
    assert_rows_equal(
        profiles.sessions.read().drop("refreshed"), session_summary(events.read())
    )


def test_refresh_rewrites_only_affected_partitions_and_omits_emptied_date(
    spark, log, correction, out
):
    funnel = DailyFunnelTable(spark, out.table("funnel"))
    funnel.build(log)
    mtimes_before = get_file_mtimes(out.table("funnel"))
    apply_delivery(
        open_event_table(spark, out.table("log"), history=log),
        correction,
        funnel.refresh,
    )
    assert collect_sorted_rows(
        funnel.read(), "event_date", "page_views", "click_events"
    ) == [
        (date(2024, 1, 6), 1, 1),
        (date(2024, 1, 7), 0, 1),
        (date(2024, 1, 8), 0, 1),
    ]
    new_files = get_file_mtimes(out.table("funnel")).keys() - mtimes_before.keys()
    assert {file.parent.name[-10:] for file in new_files} == {
        "2024-01-05",
        "2024-01-06",
    }
    assert len(list(Path(out.table("funnel")).rglob("event_date=*"))) == 4
    raw_rows = collect_sorted_rows(
        spark.read.parquet(out.table("funnel")), "event_date", "events"
    )
    assert [events for _, events in raw_rows] == [0, 2, 1, 1]


TABLE_QUERY_PAIRS = [
    (SessionTable, session_summary),
    (ProfileTable, user_profile),
    (DailyFunnelTable, daily_funnel),
]


@pytest.mark.parametrize(("kind", "rebuild"), TABLE_QUERY_PAIRS)
def test_interrupted_change_is_applied_exactly_once_when_another_batch_follows(
    spark, log, correction, out, kind, rebuild
):
    events = open_event_table(spark, out.table("log"), history=log)
    table = kind(spark, out.table("t"))
    table.build(log)
    with pytest.raises(RuntimeError, match="power cut"):
        apply_delivery(events, correction, table.refresh, stop)
    apply_delivery(
        events, correction.withColumn("event_seq", expr("2L")), table.refresh
    )
    assert events.read().where("user_id = 'dee'").count() == 2
    assert_rows_equal(table.read().drop("refreshed"), rebuild(events.read()))


def test_retracting_extreme_time_spent_preserves_mean_precision(spark, out):
    durations = {"huge": [0.1, 1e300, 0.3], "endless": [0.1, float("inf"), 0.3]}
    log = make_log(
        spark,
        [{"session_id": s, "time_spent": t} for s in durations for t in durations[s]],
    )
    changes = {"time_spent": lit(0.2), "delivered_at": localtimestamp()}
    sessions = SessionTable(spark, out.table("sessions"))
    sessions.build(log)
    events = open_event_table(spark, out.table("log"), history=log)
    apply_delivery(
        events, log.where("time_spent > 1").withColumns(changes), sessions.refresh
    )
    assert_rows_equal(sessions.read().select("avg_time_spent"), [(0.2,), (0.2,)])


@pytest.mark.parametrize(("kind", "rebuild"), TABLE_QUERY_PAIRS)
def test_small_batch_scans_fewer_records_than_full_rebuild(spark, out, kind, rebuild):
    num_rows = 200_000
    traffic = spark.range(num_rows + 5, numPartitions=2).selectExpr(
        "id AS event_seq",
        "format_string('u%05d', id DIV 100) AS user_id",
        "format_string('s%05d', id DIV 50) AS session_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS timestamp",
        "'click' AS event_type",
    )
    log = to_feed_schema(
        make_log(spark, []).unionByName(traffic, allowMissingColumns=True)
    )
    events = open_event_table(spark, out.table("log"))
    table = kind(spark, out.table("t"))
    with session_settings(spark, {"parquet.page.row.count.limit": "200"}):
        events.overwrite(log.where(f"event_seq < {num_rows}"))
        table.build(events.read())
    log.where(f"event_seq >= {num_rows} OR event_seq = {num_rows - 5000}").withColumns(
        {"event_type": lit("purchase"), "delivered_at": col("timestamp")}
    ).write.parquet(out.table("batch"))

    with capture_records_read(spark) as records_read:
        apply_delivery(events, spark.read.parquet(out.table("batch")), table.refresh)
    assert 0 < sum(records_read) < num_rows / 20
    with executed_plans(spark) as plans:
        apply_delivery(events, spark.read.parquet(out.table("batch")), table.refresh)
    assert any(
        f"GreaterThanOrEqual(event_seq,{num_rows - 5000})" in plan for plan in plans
    )
    assert_rows_equal(table.read().drop("refreshed"), rebuild(events.read()))


def apply_large_batch(spark, out, *tables, corrected_one_in=140):
    """Apply mostly new events, too many to broadcast; return the log and the fraction shuffled."""
    num_rows, url_bytes = 20_000, 512
    traffic = spark.range(num_rows + 500, numPartitions=2).selectExpr(
        "id AS event_seq",
        "string(id DIV 100) AS user_id",
        "string(id DIV 50) AS session_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS timestamp",
        "array_join(transform(sequence(0, 3), n -> sha2(string(4 * id + n), 512)), '') AS page_url",
        "'click' AS event_type",
    )
    log = to_feed_schema(
        make_log(spark, []).unionByName(traffic, allowMissingColumns=True)
    )
    in_batch = expr(f"event_seq >= {num_rows} OR event_seq % {corrected_one_in} = 7")
    changes = {"event_type": lit("purchase"), "delivered_at": col("timestamp")}
    batch = write_table(log.where(in_batch).withColumns(changes), out.table("batch"))
    events = open_event_table(spark, out.table("log"))
    events.overwrite(log.where(f"event_seq < {num_rows}"))
    for table in tables:
        table.build(events.read())
    broadcast_conf = {
        BROADCAST_KEY_BYTES.key: "15000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf), capture_shuffle_bytes(
        spark
    ) as shuffle_bytes:
        apply_delivery(events, batch, *(table.refresh for table in tables))
        current_log = write_table(events.read(), out.table("current"))
    assert_rows_equal(current_log, log.where(~in_batch).union(batch))
    return current_log, sum(shuffle_bytes) / (num_rows * url_bytes)


def test_large_batch_of_mostly_inserts_does_not_shuffle_stored_events(spark, out):
    _, shuffle_fraction = apply_large_batch(spark, out)
    assert shuffle_fraction < 0.3


def test_large_batch_refreshes_profiles_without_shuffling_log(spark, out):
    profiles = ProfileTable(spark, out.table("profiles"))
    current_log, shuffle_fraction = apply_large_batch(spark, out, profiles)
    assert shuffle_fraction < 0.4
    assert_rows_equal(profiles.read(), user_profile(current_log))


def test_large_batch_refreshes_daily_funnel_without_shuffling_log(spark, out):
    funnel = DailyFunnelTable(spark, out.table("funnel"))
    current_log, shuffle_fraction = apply_large_batch(spark, out, funnel)
    assert shuffle_fraction < 0.3
    assert_rows_equal(funnel.read(), daily_funnel(current_log))


def test_corrected_rows_over_broadcast_limit_do_not_shuffle_log(spark, out):
    funnel = DailyFunnelTable(spark, out.table("funnel"))
    current_log, shuffle_fraction = apply_large_batch(
        spark, out, funnel, corrected_one_in=16
    )
    assert shuffle_fraction < 0.3
    assert_rows_equal(funnel.read(), daily_funnel(current_log))


def test_many_aggregate_updates_for_few_users_do_not_shuffle_other_users(spark, out):
    num_rows, referrer_bytes = 10_000, 512
    traffic = spark.range(num_rows + 50, numPartitions=2).selectExpr(
        "id AS event_seq",
        "string(id DIV 150) AS user_id",
        f"string(if(id < {num_rows}, id DIV 30, id % 2 * 99)) AS session_id",
        "array_join(transform(sequence(0, 3), n -> sha2(string(4 * id + n), 512)), '') AS referrer",
    )
    log = make_log(spark, []).unionByName(traffic, allowMissingColumns=True)
    history = write_table(log.where(f"event_seq < {num_rows}"), out.table("history"))
    batch = log.where(f"event_seq >= {num_rows}").withColumn(
        "delivered_at", localtimestamp()
    )
    profiles = ProfileTable(spark, out.table("profiles"))
    profiles.build(history)
    broadcast_conf = {
        BROADCAST_KEY_BYTES.key: "15000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf), capture_shuffle_bytes(
        spark
    ) as shuffle_bytes:
        apply_delivery(
            open_event_table(spark, out.table("log"), history), batch, profiles.refresh
        )
    assert sum(shuffle_bytes) < 0.3 * num_rows * referrer_bytes
    assert_rows_equal(profiles.read(), user_profile(log))
