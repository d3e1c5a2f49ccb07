"""Tests for table, report and side file I/O, and for the shared directory."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from shoptrail.concurrency import run_concurrently
from shoptrail.schema import FACTORS_SCHEMA, LOG_SCHEMA, SEGMENT_NAMES_SCHEMA
from shoptrail.settings import session_settings
from shoptrail.sources.csv_files import (
    read_log_csv,
    read_side_file,
    write_log_csv,
    write_report,
)
from shoptrail.sources.tables import load, read_table, create_local_table, write_table
from shoptrail.sources.workspace import materialize, get_shared_dir, temporary_tables
from tests.support import (
    assert_rows_equal,
    make_log,
    read_report_lines,
    collect_sorted_rows,
)


def generate_csv_edge_cases(count: int) -> list[str]:
    """Generate random strings from characters that commonly break CSV parsing."""
    rng = random.Random(2)
    chars = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "\n",
        "\r\n",
        "#",
        "\0",
        "\u2028",
        "é",
        "x",
    ]
    return ["".join(rng.choices(chars, k=rng.randint(1, 5))) for _ in range(count)]


def test_log_round_trips_through_csv(spark, out):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    ]
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
    ]
    events = [
        {
            "page_url": text,
            "browser": text,
            "timestamp": timestamps[n % 3],
            "time_spent": numbers[n % 6],
        }
        for n, text in enumerate(
            [*generate_csv_edge_cases(2000), "NA", "null", "x" * 50_000]
        )
    ]
    log = make_log(spark, events)
    path = out.report("log")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_log_csv(log.limit(3), path)
        write_log_csv(log, path)
        assert collect_sorted_rows(read_log_csv(spark, path)) == collect_sorted_rows(
            log
        )
    header = ",".join(LOG_SCHEMA.names).encode()
    assert all(
        file.read_bytes().startswith(header) for file in Path(path).glob("*.csv")
    )


def test_report_preserves_arrays_and_distinguishes_empty_string_from_null(spark, out):
    texts = ["", None, *generate_csv_edge_cases(300)]
    rows = [(i, text, [text, "b"]) for i, text in enumerate(texts)] + [(-1, "x", [])]
    report = create_local_table(
        spark, rows, "number int, `a.b` string, details array<string>"
    )
    assert_rows_equal(write_report(report, out.report("texts"), ["number"]), rows)


def test_write_report_overwrites_with_sorted_rows(spark, out):
    write_report(spark.range(50), out.report("ids"))
    write_report(spark.range(3, 0, -1), out.report("ids"), ["id"])
    assert read_report_lines(out.report("ids")) == ["id", "1", "2", "3"]


def test_read_side_file_matches_columns_by_name_and_preserves_line_order(
    spark, tmp_path
):
    file = tmp_path / "factors.csv"
    file.write_bytes(b'Importance,Feature\r\n0.1,007\r\n,"a,b"\r\n')
    factors = read_side_file(spark, str(file), FACTORS_SCHEMA)
    assert collect_sorted_rows(factors) == [(1, "007", 0.1), (2, "a,b", None)]
    assert read_side_file(spark, str(file)).dtypes[0] == ("Importance", "double")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_side_file(spark, str(file), SEGMENT_NAMES_SCHEMA)


def test_input_table_with_missing_column_raises(spark, out):
    write_table(spark.range(1).toDF("cluster"), f"{out.root}/prior_segments.parquet")
    with pytest.raises(ValueError, match=r"lacks the columns \['user_id'\]"):
        load(spark, out.root, "prior_segments")


def test_read_table_uses_first_existing_path(spark, out):
    write_table(spark.range(2), out.table("second"))
    write_table(spark.range(3), out.table("third"))
    assert read_table(spark, *map(out.table, ["first", "second", "third"])).count() == 2


@pytest.mark.parametrize("read", [read_table, read_side_file])
def test_missing_input_returns_fallback_or_raises(spark, out, read):
    fallback = spark.range(1)
    assert read(spark, out.table("absent"), fallback=fallback) is fallback
    with pytest.raises(FileNotFoundError, match="absent"):
        read(spark, out.table("absent"))


def test_corrupt_table_raises_despite_fallback(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Py4JJavaError):
        read_table(spark, str(tmp_path), fallback=spark.range(1))


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    existing_df = materialize(spark.range(1))
    with temporary_tables(spark):
        scoped_df = run_concurrently(spark, lambda: materialize(spark.range(1)))[0]
        assert get_first_input_file(scoped_df).exists()
    assert not get_first_input_file(scoped_df).exists()
    assert get_first_input_file(existing_df).exists()
    assert (
        Path(get_shared_dir(spark).removeprefix("file:"))
        in get_first_input_file(existing_df).parents
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
