"""Tests for reading CSV logs by header. All files, including malformed ones, are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shoptrail.plans.preprocessing import profile_and_enrich
from shoptrail.sources.csv_files import read_side_file, write_log_csv
from shoptrail.sources.headed_logs import read_log_by_header
from shoptrail.sources.text_files import read_headers
from tests.support import (
    assert_rows_equal,
    minutes_after_noon,
    make_log,
    capture_records_read,
    collect_sorted_rows,
)

HEADER = "session_id,timestamp,page_url,event_type,time_spent"


def test_handles_reordered_missing_and_extra_columns(spark, tmp_path, out):
    folder = tmp_path / "logs"
    folder.mkdir()
    record = 's1,2024/01/05 12:00:00.25,"/a,b",click,NA,1e1,7'
    (folder / "a [1] é.csv").write_text(
        f'{HEADER},price,"a.b"\r\n{record}\r\n', "utf-8-sig"
    )
    (folder / "b.csv").write_text(
        "a.b,time_spent,event_type,page_url,timestamp,user_id,session_id\n"
        " 8,2.5,purchase,/,2024-01-05T12:01:00,u1,s1\n,,,,2024-01-06,null,\n"
    )
    log = read_log_by_header(spark, str(folder))
    assert log.dtypes[-2:] == [("a.b", "string"), ("price", "double")]
    columns = (
        "event_seq",
        "user_id",
        "session_id",
        "timestamp",
        "time_spent",
        "`a.b`",
        "price",
    )
    assert [row[1:] for row in collect_sorted_rows(log, *columns)] == [
        (None, "s1", minutes_after_noon(0.25 / 60), None, "7", 10),
        ("u1", "s1", minutes_after_noon(1), 2.5, " 8", None),
        (None, None, datetime(2024, 1, 6), None, None, None),
    ]

    events = profile_and_enrich(log, out)
    assert collect_sorted_rows(events, "session_event_count", "price") == [
        (0, 0),
        (2, 0),
        (2, 10),
    ]
    summary = read_side_file(spark, out.report("numeric_summary"))
    assert collect_sorted_rows(summary, "column_name", "mean") == [
        ("price", 10),
        ("time_spent", 2.5),
    ]


def test_log_csv_round_trip(spark, out):
    events = [
        {"page_url": ' "a",\r\n\\ ', "timestamp": minutes_after_noon(1 / 600)},
        {"time_spent": 1},
    ]
    log = make_log(spark, events)
    write_log_csv(log, out.report("log"))
    assert_rows_equal(read_log_by_header(spark, out.report("log")), log)


def test_only_records_with_extra_columns_are_rescanned(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n" + 100 * "s,,/,click,1\n")
    (tmp_path / "wider.csv").write_text(
        f"{HEADER},price,note\n" + 5 * ",,,,,2,\n,,,,,,x\n"
    )
    with capture_records_read(spark) as records_read:
        log = read_log_by_header(spark, str(tmp_path))
    assert sum(records_read) == 100 + 2 * 10
    assert log.dtypes[-2:] == [("note", "string"), ("price", "double")]


@pytest.mark.parametrize("records", ["", 2 * ",,,,,NA\n"])
def test_empty_extra_column_is_inferred_as_double(spark, tmp_path, records):
    (tmp_path / "log.csv").write_text(f"{HEADER},price\n{records}")
    log = read_log_by_header(spark, str(tmp_path))
    assert log.dtypes[-1] == ("price", "double") and log.count() == records.count("\n")


def test_read_headers_handles_empty_hidden_compressed_and_unterminated_files(
    spark, tmp_path
):
    contents = {
        "empty.csv": b"",
        "only_a_mark.csv": "".encode("utf-8-sig"),
        "_hidden.csv": b"a\n",
        "blank.csv": b"\na\n",
        "damaged.csv": b"a\xff\n",
        "long.csv": 200_000 * b"a" + b"\nb\n",
        "marked.csv": "é\rb\r\nc".encode("utf-8-sig"),
        "nested/packed.csv.gz": gzip.compress(b"a,b\n1,2\n"),
        "unfinished.csv": b"a,b",
    }
    (tmp_path / "nested").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    headers = collect_sorted_rows(read_headers(spark, str(tmp_path)))
    assert {uri.rpartition("/")[2]: header for uri, header in headers} == {
        "blank.csv": "",
        "damaged.csv": "a\ufffd",
        "long.csv": 200_000 * "a",
        "marked.csv": "é\rb\r",
        "packed.csv.gz": "a,b",
        "unfinished.csv": "a,b",
    }


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("session_id,page_url,event_type\n", "lacks timestamp, time_spent"),
        (f"{HEADER},Page_URL\n", "names a column twice"),
        (f"{HEADER}\ns,yesterday,/,click,1\n", "Malformed timestamp: yesterday"),
        (f"{HEADER}\ns,,/,click,12s\n", "Malformed time_spent: 12s"),
    ],
)
def test_raises_on_invalid_header_or_malformed_value(spark, tmp_path, content, error):
    (tmp_path / "log.csv").write_text(content)
    with pytest.raises((ValueError, PySparkException), match=error):
        read_log_by_header(spark, str(tmp_path))
