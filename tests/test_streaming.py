"""Streaming jobs produce exactly-once results across failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.incremental.deliveries import build_new_session_examples
from shoptrail.plans.conversion import fit_scorer
from shoptrail.queries import behaviour, preparation, streams
from shoptrail.sources.tables import load
from shoptrail.streaming import export_jobs, feed_jobs, log_jobs
from shoptrail.streaming.replay import split_into_ordered_batches, replay_in_batches
from tests.support import (
    assert_rows_equal,
    minutes_after_noon,
    make_log,
    collect_sorted_rows,
    run_sql,
)


def run_with_crash_before_commit(job, df, order_by):
    """Run the job on two batches with a simulated crash in between and return its output.

    Deleting the checkpoint commit files makes Spark replay the already written first batch.
    """
    inbox = job.out.table("inbox")
    first_batch, second_batch = split_into_ordered_batches(df, order_by, 2)
    first_batch.write.mode("append").parquet(inbox)
    job.catch_up(inbox)
    commit_files = list(Path(job.out.progress("")).glob("*/commits/*0*"))
    assert commit_files
    for file in commit_files:
        file.unlink()
    second_batch.write.mode("append").parquet(inbox)
    job.catch_up(inbox)
    return job.read()


@pytest.mark.parametrize(
    ("job_class", "table", "order_by", "expected"),
    [
        (log_jobs.LiveSessions, "click_log", "event_seq", streams.FLAGGED_SESSIONS_SQL),
        (
            log_jobs.LiveHourlyFunnel,
            "click_log",
            "event_seq",
            streams.HOURLY_FUNNEL_SQL,
        ),
        (log_jobs.LiveVisits, "click_log", "event_seq", streams.IDLE_VISITS_SQL),
        (
            feed_jobs.LiveConversionByTime,
            "click_feed",
            "delivered_at",
            streams.FEED_CONVERSION_BY_TIME_SQL,
        ),
    ],
    ids=["sessions", "hours", "visits", "feed"],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, out, job_class, table, order_by, expected
):
    result = run_with_crash_before_commit(
        job_class(spark, out), load(spark, awkward_dir, table), order_by
    )
    assert_rows_equal(result, run_sql(awkward_dir, expected).fetchall())


def test_failure_between_report_and_event_writes_does_not_double_count(
    spark, awkward_dir, out
):
    class FailingJob(feed_jobs.LiveConversionByTime):
        def follow(self, change, batch_id):
            super().follow(change, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_in_batches(
            FailingJob(spark, out),
            load(spark, awkward_dir, "click_feed"),
            "delivered_at",
            2,
        )
    job = feed_jobs.LiveConversionByTime(spark, out)
    job.catch_up(out.table("inbox"))
    assert_rows_equal(
        job.read(), run_sql(awkward_dir, streams.FEED_CONVERSION_BY_TIME_SQL).fetchall()
    )


def test_batch_replay_does_not_double_count_segment_activity(spark, awkward_dir, out):
    lookup_tables = [
        load(spark, awkward_dir, name) for name in ("prior_segments", "segment_names")
    ]
    job = log_jobs.LiveSegmentPages(spark, out, *lookup_tables)
    result = run_with_crash_before_commit(
        job, load(spark, awkward_dir, "click_log"), "event_seq"
    )
    assert_rows_equal(
        result, run_sql(awkward_dir, streams.SEGMENT_ACTIVITY_SQL).fetchall()
    )


def test_each_export_line_is_appended_or_quarantined_exactly_once(
    spark, awkward_dir, out
):
    job = export_jobs.CleanExport(spark, out)
    events = run_with_crash_before_commit(
        job, load(spark, awkward_dir, "click_export"), "line_id"
    )
    rejected = job.rejected()
    assert_rows_equal(events, run_sql(awkward_dir, streams.CLEAN_EXPORT_SQL).fetchall())
    assert_rows_equal(
        rejected, run_sql(awkward_dir, preparation.REJECTED_LINES_SQL).fetchall()
    )


def test_late_event_merges_two_visits_in_running_query(spark, out):
    job = log_jobs.LiveVisits(spark, out)
    inbox = out.table("inbox")

    def append_events(*minutes):
        events = [
            {"user_id": "ann", "timestamp": minutes_after_noon(minute)}
            for minute in minutes
        ]
        make_log(spark, events).write.mode("append").parquet(inbox)

    append_events(0, 60, 90.01)
    (query,) = job.start(job.inbox(inbox), processingTime="1 second")
    try:
        query.processAllAvailable()
        assert job.read().count() == 3
        append_events(30)
        query.processAllAvailable()
    finally:
        query.stop()
    visits = collect_sorted_rows(job.read(), "visit_start", "visit_end", "event_count")
    assert visits == [
        (minutes_after_noon(0), minutes_after_noon(60), 3),
        (minutes_after_noon(90.01), minutes_after_noon(90.01), 1),
    ]


def test_streaming_job_leaves_spark_conf_unchanged(spark, out):
    original_conf = spark.conf.getAll
    log = make_log(spark, [{"session_id": "s"}])
    replay_in_batches(log_jobs.LiveSessions(spark, out), log, "event_seq", batches=1)
    assert spark.conf.getAll == original_conf


def test_streaming_scores_match_batch_scores(spark, awkward_dir):
    scorer, _ = fit_scorer(behaviour.session_examples(spark, awkward_dir))
    feed = load(spark, awkward_dir, "click_feed")
    log = load(spark, awkward_dir, "click_log")
    stream_scores = streams.stream_session_scoring(spark, awkward_dir)
    batch_scores = scorer.score(build_new_session_examples(feed, log))
    assert_rows_equal(stream_scores.drop("event_count"), batch_scores.drop("user_id"))
    event_counts_sql = f"""
        SELECT session_id, count(*) FROM ({streams.LATEST_VERSIONS_SQL})
        ANTI JOIN click_log USING (session_id) WHERE session_id IS NOT NULL GROUP BY session_id"""
    expected = run_sql(awkward_dir, event_counts_sql).fetchall()
    assert_rows_equal(stream_scores.select("session_id", "event_count"), expected)
