"""Tests for KeyedTable upserts, deletes, batch replays and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import LongType, StringType

from shoptrail.incremental.keyed_table import KeyedTable
from shoptrail.schema import build_schema
from shoptrail.sources.tables import create_local_table
from tests.support import get_file_mtimes, collect_sorted_rows

SCHEMA = build_schema(key=StringType(), value=LongType())


@pytest.fixture
def table(spark, out):
    return KeyedTable(spark, out.table("keyed"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_table(spark, values.items(), SCHEMA)


def read_as_dict(table: KeyedTable) -> dict:
    records = collect_sorted_rows(table.read())
    assert len(records) == len(dict(records))
    return dict(records)


@pytest.mark.parametrize("compact_after", [2, 24])
def test_upsert_inserts_updates_deletes_and_reinserts_rows(table, rows, compact_after):
    table = replace(table, compact_after=compact_after)
    assert read_as_dict(table) == {}
    table.overwrite(rows(a=1, b=2, c=3))
    first_version = table.read()
    table.upsert(rows(a=None, d=4), stale=rows(a=0, b=0, never_stored=0))
    assert read_as_dict(table) == {"a": None, "c": 3, "d": 4}
    table.upsert(rows(b=5), stale=rows(d=0))
    assert read_as_dict(table) == {"a": None, "b": 5, "c": 3}
    assert dict(collect_sorted_rows(first_version)) == {"a": 1, "b": 2, "c": 3}
    assert table.last_commit().last_full_version == (4 if compact_after == 2 else 1)


def test_upsert_merges_into_initial_table(table, rows):
    table = replace(table, initial=rows(a=1, b=2))
    table.upsert(rows(b=3))
    assert read_as_dict(table) == {"a": 1, "b": 3}


def test_read_filter_matches_only_current_rows(table, rows):
    table.overwrite(rows(a=1, b=1, c=2, d=2))
    table.upsert(rows(a=2, c=1))
    assert collect_sorted_rows(table.read(where="value = 1")) == [("b", 1), ("c", 1)]


def test_empty_upsert_leaves_table_readable(table, rows):
    table = replace(table, compact_after=2)
    table.overwrite(rows(a=1))
    for _ in range(2):
        table.upsert(rows())
        assert read_as_dict(table) == {"a": 1}


def test_compaction_rewrites_only_files_with_changed_keys(spark, table, rows):
    table = replace(table, compact_after=1, rows_per_file=2)
    table.overwrite(rows(a=1, b=2, c=3, d=4, e=5, f=6).coalesce(1))
    initial_mtimes = get_file_mtimes(f"{table.path}/version=1")
    table.upsert(rows(c=0))
    table.upsert(rows(z=9), stale=rows(f=0))
    assert read_as_dict(table) == {"a": 1, "b": 2, "c": 0, "d": 4, "e": 5, "z": 9}
    rewritten_rows = [
        collect_sorted_rows(spark.read.parquet(f"{table.path}/version={n}"))
        for n in (3, 5)
    ]
    assert rewritten_rows == [[("c", 0), ("d", 4)], [("e", 5), ("z", 9)]]
    assert get_file_mtimes(f"{table.path}/version=1") == initial_mtimes


def test_replayed_batch_is_skipped_even_after_compaction(table, rows):
    table = replace(table, compact_after=1)
    table.upsert(rows(a=1), batch_id=0)
    table.upsert(rows(a=2), batch_id=0)
    table.overwrite(rows(a=3), batch_id=0)
    assert read_as_dict(table) == {"a": 1}


def test_batch_id_reset_raises_lost_checkpoint_error(table, rows):
    table.upsert(rows(a=1), batch_id=5)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        table.upsert(rows(b=2), batch_id=0)


def test_last_commit_finds_latest_version_for_any_commit_count(table):
    commits_dir = Path(table.path, "_commits")
    commits_dir.mkdir(parents=True)
    for version in range(1, 35):
        assert table.last_commit().version == version - 1
        (commits_dir / f"{version:010d}.json").write_text(f'{{"version": {version}}}')


def test_failed_write_or_commit_preserves_last_committed_version(table, rows):
    table.overwrite(rows(a=1))
    failing_df = table.read().withColumn("value", raise_error("stopped").cast("bigint"))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df)
    assert read_as_dict(table) == {"a": 1}

    table.upsert(rows(a=2, b=2))
    max(Path(table.path, "_commits").glob("*.json")).write_bytes(b"")
    assert read_as_dict(table) == {"a": 1}

    table.upsert(rows(c=3))
    assert read_as_dict(table) == {"a": 1, "c": 3}
