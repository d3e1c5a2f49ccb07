"""Input tables covering edge cases. All values, addresses and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from shoptrail import schema
from shoptrail.sources.raw_export import HEADER, RECORD_FIELDS

Record = dict[str, Any]

NAN = float("nan")

# New York's spring DST transition skips the hour that begins one hour after this.
_BEFORE_DST_CHANGE = datetime(2024, 3, 10, 1)

_COLUMN_VALUES = {
    "user_id": [None, "unknown", "", "U1", "ü", *[f"u{n}" for n in range(25)]],
    "session_id": [None, "unknown", "", *[f"s{n}" for n in range(45)]],
    # The last two sort one way by code point and the other way in UTF-16.
    "page_category": [
        "home",
        "Home",
        "product",
        "cart",
        "cart ",
        "",
        None,
        "ｚ",
        "\U0001f6d2",
    ],
    "page_url": [
        "/",
        "",
        None,
        "//x",
        "/a",
        "/A/b",
        "/s?q=1,2",
        "?q",
        '/"q"\\',
        "http://x.test/a",
    ],
    "event_type": [
        *["page_view"] * 6,
        *[
            "PAGE_VIEW",
            "click",
            "Click",
            "add_to_cart",
            "ADD_TO_CART",
            "remove_from_cart",
        ],
        *["purchase", "purchase ", "Wish", "", None],
    ],
    "device_type": ["mobile", "Mobile", "desktop", "tv ", "", "all", "Unknown", None],
    "referrer": ["direct", "Écho", "écho", "a.b`c", 'say "hi", then', None],
    "time_spent": [None, NAN, 0.0, -3.5, 1.25, 7.0, 61.5, 1e-7, 20_000.125],
    "ip_address": ["192.0.2.1", "2001:db8::1", "NA", None],
    "browser": ["Lumen", "NØRD", None],
}
_NUMERIC_STRINGS = [
    " 4.2 ",
    "\t.5\n",
    "-31e-2",
    "7.",
    "+2",
    "1d",
    "3,5",
    "Infinity",
    "1e999",
    "٣",
    "",
]


def _generate_event(rng: random.Random, index: int) -> Record:
    event = {name: rng.choice(values) for name, values in _COLUMN_VALUES.items()}
    # 15-minute steps produce tied timestamps and gaps of exactly 30 minutes.
    offset = timedelta(
        days=rng.choice([-9, -1, 0, 0, 1]), minutes=15 * rng.randrange(-6, 9)
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, 500_000]))
    event["timestamp"] = (
        None if rng.random() < 0.05 else _BEFORE_DST_CHANGE + offset + jitter
    )
    if rng.random() < 1 / 3:
        event["session_id"] = "kiosk"
    if rng.random() < 1 / 3:
        event["user_id"] = "clerk"
    return {"event_seq": 7 * index - 100, **event}


def _generate_log(rng: random.Random) -> list[Record]:
    overrides = [
        {
            "session_id": "untimed",
            "user_id": "u1",
            "timestamp": None,
            "time_spent": NAN,
        },
        {
            "session_id": "leaving",
            "user_id": "leaver",
            "timestamp": datetime(1969, 12, 31, 23, 59),
        },
        # Each of these sessions is shared by two users, chaining them into one connected component.
        *[
            {"session_id": f"link{n // 2}", "user_id": f"c{(n + 1) // 2}"}
            for n in range(12)
        ],
    ]
    events = [_generate_event(rng, index) for index in range(600)]
    events += [
        _generate_event(rng, 600 + n) | values for n, values in enumerate(overrides)
    ]
    events += [
        event | {"event_seq": event["event_seq"] + 1} for event in events[:600:40]
    ]
    rng.shuffle(events)
    return events


def _generate_feed(rng: random.Random, log: list[Record]) -> list[Record]:
    def with_delivery_time(event: Record, slot: int) -> Record:
        return event | {
            "delivered_at": _BEFORE_DST_CHANGE + timedelta(minutes=30 * slot)
        }

    feed = []
    for index in range(1000, 1090):
        for slot in rng.sample(range(8), rng.choice([1, 1, 2, 3])):
            event = _generate_event(rng, index)
            if index % 3 == 0:
                event["event_seq"] = log[index - 1000]["event_seq"]
            elif index % 3 == 1:
                new_id = f"new{rng.randrange(12)}"
                event |= {
                    "session_id": new_id,
                    "user_id": new_id,
                    "device_type": "Watch",
                }
            feed.append(with_delivery_time(event, slot))
    # This correction replaces the only event of a session, a user and a date.
    superseded = next(event for event in log if event["session_id"] == "leaving")
    feed.append(
        with_delivery_time(
            _generate_event(rng, 0) | {"event_seq": superseded["event_seq"]}, 9
        )
    )
    feed += feed[::9]
    rng.shuffle(feed)
    return feed


def as_line(fields: list[Any]) -> str:
    """Format the fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _build_export_lines(log: list[Record]) -> list[Record]:
    valid_line = "u1,s1,2024-03-10 02:30:00,home,/,click,tv,direct,.75,192.0.2.1,Lumen"
    lines = [as_line([event[name] for name in RECORD_FIELDS]) for event in log[:300]]
    lines += [
        *[
            HEADER,
            "",
            " ",
            HEADER.upper(),
            "," * 10,
            valid_line,
            valid_line,
            valid_line + ",",
            valid_line[:-6],
        ],
        *[
            valid_line.replace("s1", text)
            for text in ["NA", '"null"', '""', " NA", 's"1', '"s"1']
        ],
        *[valid_line.replace("03-10", text) for text in ["02-30", "3-10", "02-29"]],
        *[
            valid_line.replace(".75", text)
            for text in ["3E-1", "1d", " 1", "1e999", "-nan", '"5."']
        ],
    ]
    return [
        {"line_id": 3 * index, "file_name": f"day{index // 90}.csv", "line": line}
        for index, line in enumerate(lines)
    ]


def _generate_sheet_row(rng: random.Random, id_column: str) -> Record:
    def sample_feature(mean: float) -> float | None:
        return rng.choice([None, NAN]) if rng.random() < 0.05 else rng.gauss(mean, 1)

    return {
        id_column: rng.choice([None, "twin", f"v{rng.randrange(10_000)}"]),
        "feature1": sample_feature(rng.choice([-8, 8])),
        "feature2": sample_feature(rng.choice([-8, 8])),
        "feature3": rng.choice([None, *_NUMERIC_STRINGS]),
    }


def _generate_tables() -> dict[str, tuple[Any, list[Record]]]:
    rng = random.Random(7)
    string = StringType()
    double = DoubleType()
    long = LongType()
    integer = IntegerType()
    log = _generate_log(rng)
    user_ids = ["unknown", "clerk", "", "c0", *[f"u{n}" for n in range(18)]]
    clusters = [0, 1, 2, 11]
    segments = [
        {"user_id": user, "cluster": clusters[n % 4]} for n, user in enumerate(user_ids)
    ]
    names = [
        (9, 0, None),
        (1, 0, "Old"),
        (4, 0, 'New, "bold"'),
        (2, 1, "Twins"),
        (3, 2, "Twins"),
    ]
    names += [(5, None, "Stray"), (6, 5, "")]
    factors = [
        (4, "b", 0.9),
        (1, None, 0.1),
        (2, "007", None),
        (3, "007", 0.2),
        (5, "z", NAN),
    ]
    predictions = [
        {
            "session_id": rng.choice([None, "a", "b"]),
            "user_id": rng.choice(_COLUMN_VALUES["user_id"]),
            "converted": rng.choice([0, 0, 1, None, 2]),
            "prediction": rng.choice([0, 1, 1, None, -1]),
        }
        for _ in range(150)
    ]
    visitors = [
        _generate_sheet_row(rng, "visitor_id")
        | {
            "feature4": None,
            "feature5": rng.choice(_NUMERIC_STRINGS),
            "remark": "à revoir",
        }
        for _ in range(120)
    ]
    visits = [
        _generate_sheet_row(rng, "visit_id")
        | {
            "video_plays": 2 if n == 0 else None,
            "did_buy": rng.choice([0, 0, 0, 1, None, 3]),
        }
        for n in range(120)
    ]
    feature_types = {"feature1": double, "feature2": double, "feature3": string}
    return {
        "click_log": (schema.LOG_SCHEMA, log),
        "click_feed": (schema.FEED_SCHEMA, _generate_feed(rng, log)),
        "click_export": (schema.EXPORT_LINES_SCHEMA, _build_export_lines(log)),
        "prior_segments": (
            schema.SEGMENTS_SCHEMA,
            [*segments, {"user_id": "gone", "cluster": 5}],
        ),
        "segment_names": (
            schema.SEGMENT_NAMES_SCHEMA,
            [dict(zip(schema.SEGMENT_NAMES_SCHEMA.names, row)) for row in names],
        ),
        "scorer_factors": (
            schema.FACTORS_SCHEMA,
            [dict(zip(schema.FACTORS_SCHEMA.names, row)) for row in factors],
        ),
        "scored_sessions": (
            schema.build_schema(
                session_id=string, user_id=string, converted=integer, prediction=integer
            ),
            predictions,
        ),
        "user_sheet": (
            schema.build_schema(
                visitor_id=string,
                **feature_types,
                feature4=long,
                feature5=string,
                remark=string,
            ),
            visitors + [visitors[0]] * 60,
        ),
        "session_sheet": (
            schema.build_schema(
                visit_id=string,
                **feature_types,
                video_plays=long,
                did_buy=integer,
                label_source=string,
            ),
            visits + [visits[1] | {"did_buy": 0}] * 60,
        ),
    }


def write_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write every input table to the directory as Parquet and return the directory path."""
    for name, (table_schema, rows) in _generate_tables().items():
        table = pa.Table.from_pylist(
            rows if with_rows else [], to_arrow_schema(table_schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
