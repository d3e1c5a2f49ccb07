"""Tests for parsing the raw export. All input lines, including malformed ones, are synthetic."""

import gzip
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shoptrail.schema import EXPORT_LINES_SCHEMA
from shoptrail.settings import session_settings
from shoptrail.sources import text_files
from shoptrail.sources.raw_export import (
    HEADER,
    NULL_MARKERS,
    parse_export,
    read_export_lines,
)
from shoptrail.sources.tables import create_local_table
from tests.awkward import as_line
from tests.support import assert_rows_equal, collect_sorted_rows


def make_export_line(
    user="u", timestamp="2024-02-29 23:59:59", time_spent="1.5", browser="b"
) -> str:
    return (
        f"{user},s,{timestamp},home,/,click,tv,direct,{time_spent},192.0.2.1,{browser}"
    )


def parse_lines(spark, lines):
    rows = [(line_id, "day.csv", line) for line_id, line in enumerate(lines)]
    return parse_export(create_local_table(spark, rows, EXPORT_LINES_SCHEMA))


def test_malformed_lines_are_rejected_with_first_matching_reason(spark):
    bad_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
    ]
    bad_timestamps += [
        "2024-01-01T10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 10:00:00\n",
        " NA",
    ]
    bad_numbers = [
        "12s",
        "1d",
        "0x1p3",
        "Infinity",
        "1e999",
        " 1",
        ".",
        "1e",
        "１",
        "1\n",
        "--1",
    ]
    expected_reasons = {
        **{
            make_export_line(user=user): "fields"
            for user in ['a"b', '"a"b', '"a', ' "a"', "a,b", '"""']
        },
        make_export_line(user="a,b", timestamp="never"): "fields",
        make_export_line(timestamp="never", time_spent="long"): "timestamp",
        **{make_export_line(timestamp=text): "timestamp" for text in bad_timestamps},
        **{make_export_line(time_spent=text): "time_spent" for text in bad_numbers},
    }
    log, rejected = parse_lines(spark, [HEADER, "", *expected_reasons])
    assert log.isEmpty()
    assert dict(collect_sorted_rows(rejected, "line", "reason")) == expected_reasons


def test_quoted_and_unquoted_null_markers_parse_as_null(spark):
    markers = [*NULL_MARKERS, *[f'"{marker}"' for marker in NULL_MARKERS]]
    log, _ = parse_lines(
        spark, [make_export_line(marker, marker, marker) for marker in markers]
    )
    assert collect_sorted_rows(log, "user_id", "timestamp", "time_spent") == [
        (None,) * 3
    ] * len(markers)


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(1)
    chars = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "\r",
        "\n",
        "\0",
        "\ufeff",
        "\uffff",
        "é",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randint(1, 5))) for _ in range(3000)]
    texts += ['"' * 20_000, "x," * 20_000]
    fixed_fields = ["s", datetime(2024, 1, 1), "c", "/", "e", "d", "r", 0.5, "i"]
    records = [[text, *fixed_fields, text[::-1]] for text in texts]
    log, _ = parse_lines(spark, map(as_line, records))
    assert_rows_equal(
        log, [(line_id, *fields) for line_id, fields in enumerate(records)]
    )


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    lines = [make_export_line(user=f"u{i}") for i in range(900)]
    (tmp_path / "b day").mkdir()
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *lines[:500], ""]), encoding="utf-8-sig"
    )
    (tmp_path / "b day" / "é 1%.csv").write_text("\r\n".join([HEADER, *lines[500:800]]))
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *lines[800:]]).encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        log, rejected = parse_export(read_export_lines(spark, str(tmp_path)))
        events = collect_sorted_rows(log, "event_seq", "user_id")
        assert rejected.isEmpty()
    assert len(dict(events)) == len(lines)
    assert [user for _, user in events] == [f"u{i}" for i in range(900)]


def test_mismatched_header_raises(spark, tmp_path):
    swapped_header = HEADER.replace("user_id,session_id", "session_id,user_id")
    for name, header in (("good.csv", HEADER), ("swapped.csv", swapped_header)):
        (tmp_path / name).write_text(f"{header}\n{make_export_line()}\n")
    with pytest.raises(
        ValueError, match="swapped.csv does not begin with the export's header"
    ):
        read_export_lines(spark, str(tmp_path))


def test_existing_event_seq_is_used_as_line_id(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"event_seq,{HEADER}\n70,{make_export_line()}\n-3,broken\n5,\n"
    )
    log, rejected = parse_export(read_export_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(log, "event_seq", "user_id") == [(70, "u")]
    assert collect_sorted_rows(rejected, "line_id", "line") == [(-3, "broken")]


def test_line_id_overflow_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "ID_BITS", 4)
    (tmp_path / "0.csv").write_text(
        "\n".join([HEADER, make_export_line(), make_export_line()])
    )
    assert collect_sorted_rows(read_export_lines(spark, str(tmp_path)), "line_id") == [
        (0,),
        (1,),
        (2,),
    ]
    for i in range(1, 5):
        (tmp_path / f"{i}.csv").write_text(HEADER)
    with pytest.raises(PySparkException, match="Cannot number the lines"):
        read_export_lines(spark, str(tmp_path)).collect()
