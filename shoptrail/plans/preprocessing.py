"""Ingest, validate and profile the raw export, and write the enriched events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shoptrail.concurrency import run_concurrently
from shoptrail.operators import profiling
from shoptrail.operators.cleaning import enrich_events
from shoptrail.sources.csv_files import write_report
from shoptrail.sources.raw_export import (
    select_accepted_log,
    validate_records,
    parse_export,
    rejected_lines,
)
from shoptrail.sources.tables import write_table
from shoptrail.sources.workspace import RunFolder


def quarantine_rejected_lines(lines: DataFrame, out: RunFolder) -> DataFrame:
    """Write malformed export lines and their rejection reasons to the 'rejected_lines' table."""
    _, rejected = parse_export(lines)
    return write_table(rejected, out.table("rejected_lines"))


def ingest(lines: DataFrame, out: RunFolder) -> DataFrame:
    """Parse export lines once, write them partitioned by validity, and return the typed log.

    The log is the 'accepted=true' partition of the 'export_records' table. The few rejected
    records are then copied to the 'rejected_lines' table.
    """
    path = out.table("export_records")
    records = validate_records(lines)
    records.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "accepted"
    )
    saved_df = lines.sparkSession.read.schema(records.schema).parquet(path)
    write_table(rejected_lines(saved_df), out.table("rejected_lines"))
    return select_accepted_log(saved_df)


def _write_distribution(profile: DataFrame, section: str, out: RunFolder) -> None:
    metric_cols = ["n", "pct"] if section == "device_type" else ["n"]
    counts = profile.where(col("section") == section).withColumnRenamed("item", section)
    order_by = [col("hour").cast("int")] if section == "hour" else [desc("n"), section]
    write_report(
        counts.select(section, *metric_cols),
        out.report(f"events_by_{section}"),
        order_by,
    )


def _write_profile_counts(log: DataFrame, out: RunFolder) -> DataFrame:
    profile = write_report(
        profiling.profile_log(log), out.report("profile"), ["section", "item"]
    )
    run_concurrently(
        log.sparkSession,
        *[
            partial(_write_distribution, profile, name, out)
            for name in profiling.DISTRIBUTION_SECTIONS
        ],
    )
    return profile


def write_profile(log: DataFrame, out: RunFolder) -> DataFrame:
    """Write the raw log's schema, preview, statistics and count reports; return the counts."""
    tables = {"click_log": log}
    profile, *_ = run_concurrently(
        log.sparkSession,
        lambda: _write_profile_counts(log, out),
        lambda: write_report(
            profiling.numeric_summary(tables), out.report("numeric_summary")
        ),
        lambda: write_report(
            profiling.column_types(log), out.report("columns"), ["position"]
        ),
        lambda: write_report(
            profiling.first_rows(log), out.report("first_rows"), ["event_seq"]
        ),
    )
    return profile


def write_enriched_events(log: DataFrame, out: RunFolder) -> DataFrame:
    """Clean and enrich the log, and write it to the 'enriched_events' table."""
    return write_table(enrich_events(log), out.table("enriched_events"))


def profile_and_enrich(log: DataFrame, out: RunFolder) -> DataFrame:
    """Profile a saved log in its raw form, and write and return its enriched events."""
    events, _ = run_concurrently(
        log.sparkSession,
        lambda: write_enriched_events(log, out),
        lambda: write_profile(log, out),
    )
    return events


def preprocess(lines: DataFrame, out: RunFolder) -> DataFrame:
    """Validate and profile export lines, and write and return the enriched events."""
    return profile_and_enrich(ingest(lines, out), out)
