"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest

from shoptrail.llm.tool_calls import link_tool_calls
from shoptrail.sources.tables import create_local_table
from tests.llm.support import with_conflicting_columns
from tests.support import executed_plans

TOOL_SCHEMAS = {
    "any": {},
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {
                "type": "string",
                "minLength": 2,
                "maxLength": 5,
                "pattern": "^[A-Z]",
            },
            "nights": {"type": "integer", "minimum": 1, "maximum": 9},
            "a/b": {"enum": [1, "x", None]},
            "guests": {
                "type": ["array", "null"],
                "minItems": 1,
                "maxItems": 2,
                "items": {
                    "required": ["age"],
                    "properties": {"age": {"type": "number"}},
                },
            },
        },
    },
}

ARGUMENT_CASES = [
    (
        {
            "city": "Oslo",
            "nights": 9.0,
            "a/b": None,
            "guests": [{"age": 1.5, "pet": True}],
        },
        [],
    ),
    ('{"city": "Rom", "guests": null}', []),
    ([], ["type:"]),
    ({"town": "Oslo"}, ["additionalProperties:/town", "required:/city"]),
    (
        {"city": "x", "nights": 0},
        ["minLength:/city", "minimum:/nights", "pattern:/city"],
    ),
    (
        {"city": "Bergen", "nights": 9.5},
        ["maxLength:/city", "maximum:/nights", "type:/nights"],
    ),
    (
        {"city": 12, "nights": "3", "a/b": "1"},
        ["enum:/a~1b", "type:/city", "type:/nights"],
    ),
    ({"city": None, "guests": []}, ["minItems:/guests", "type:/city"]),
    (
        {"city": "Oslo", "guests": [{}, {"age": "x"}, {"age": 3}]},
        ["maxItems:/guests", "required:/guests/~/age", "type:/guests/~/age"],
    ),
]

NESTED_ARGUMENTS = {"z": 1.5, "a": {"é": []}}

_rng = random.Random(1)
DEPENDENCY_GRAPH = {
    f"c{n}": [f"c{m}" for m in range(n) if _rng.random() < 0.1] for n in range(60)
}


def format_tool_call(call_id, *depends_on, name="any", arguments=None):
    fields = {"name": name, "id": call_id, "depends_on": depends_on}
    fields |= {} if arguments is None else {"arguments": arguments}
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


CONVERSATIONS = {
    1: [
        (0, "user", 'Say "é"\n' + format_tool_call("quoted")),
        (
            1,
            "assistant",
            "Sure."
            + format_tool_call("b", "a")
            + format_tool_call("a", arguments=NESTED_ARGUMENTS),
        ),
        (2, "tool", result("b", {"y": 1, "x": None}) + "\n" + result("a")),
        (3, "assistant", format_tool_call("c", "a")),
    ],
    2: [
        (0, "tool", result("early")),
        (
            1,
            "assistant",
            format_tool_call("x", "y")
            + format_tool_call("y", "x")
            + format_tool_call("z", "y")
            + format_tool_call("a", "later"),
        ),
        (
            2,
            "assistant",
            format_tool_call("later", "gone")
            + format_tool_call("early")
            + format_tool_call("a")
            + format_tool_call(None, name="no"),
        ),
        (
            3,
            "tool",
            result("a", 1) + result("a", 2) + result("b") + "<tool_result>{broken",
        ),
        (4, "assistant", '<tool_call>{"id": 1, "id": 2}</tool_call>'),
    ],
    3: [
        (n, "assistant", format_tool_call(n, name="book", arguments=a))
        for n, (a, _) in enumerate(ARGUMENT_CASES)
    ],
    4: [
        (
            0,
            "assistant",
            "".join(
                format_tool_call(n, *DEPENDENCY_GRAPH[n])
                for n in _rng.sample(list(DEPENDENCY_GRAPH), 60)
            ),
        )
    ],
    None: [
        *[(0, "assistant", "Twice." + format_tool_call("a"))] * 2,
        (1, None, None),
        (2, "assistant", ""),
        (None, "tool", result("a", "long " * 50_000)),
    ],
}


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return create_local_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


@pytest.fixture(scope="module")
def transcripts(spark):
    with executed_plans(spark) as plans:
        linked_df = link_tool_calls(
            with_conflicting_columns(make_turns_df(spark, CONVERSATIONS)), TOOL_SCHEMAS
        )
        rows = linked_df.orderBy("turn", "step").collect()
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "InPandas")
    )
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def test_emits_canonical_json_in_dependency_order(transcripts):
    def make_call_message(call_id, depends_on, arguments):
        fields = {
            "id": call_id,
            "name": "any",
            "depends_on": depends_on,
            "arguments": arguments,
        }
        return {"role": "assistant", "tool_call": fields}

    expected = [
        {"role": "user", "content": CONVERSATIONS[1][0][2]},
        {"role": "assistant", "content": "Sure."},
        make_call_message("a", [], NESTED_ARGUMENTS),
        {"role": "tool", "tool_call_id": "a", "content": "ok"},
        make_call_message("b", ["a"], {}),
        {"role": "tool", "tool_call_id": "b", "content": {"y": 1, "x": None}},
        make_call_message("c", ["a"], {}),
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert [row.message for row in transcripts[1]] == [
        json.dumps(m, **json_options) for m in expected
    ]
    assert [row.errors for row in transcripts[1]] == [[]] * 6 + [["missing_result"]]


def test_reports_all_errors_without_dropping_rows(transcripts):
    assert [(row.role, row.call_id, *row.errors) for row in transcripts[2]] == [
        ("tool", "early", "result_before_call"),
        ("assistant", "a", "later_dependency"),
        ("tool", "a"),
        *[
            ("assistant", call_id, "dependency_cycle", "missing_result")
            for call_id in "xyz"
        ],
        ("assistant", "later", "unknown_dependency", "missing_result"),
        ("assistant", "early", "missing_result"),
        ("assistant", "a", "duplicate_id"),
        ("assistant", None, "missing_id", "unknown_tool"),
        ("tool", "a", "duplicate_result"),
        ("tool", "b", "unknown_call"),
        ("tool", None, "invalid_json"),
        ("assistant", None, "invalid_json"),
    ]
    assert json.loads(transcripts[2][2].message)["content"] == 1


def test_validates_arguments_at_every_nesting_level(transcripts):
    assert [row.errors[1:] for row in transcripts[3]] == [
        errors for _, errors in ARGUMENT_CASES
    ]


def test_orders_calls_by_topological_level(transcripts):
    call_ids = [row.call_id for row in transcripts[4]]
    sorter = TopologicalSorter(DEPENDENCY_GRAPH)
    sorter.prepare()
    while level := sorter.get_ready():
        assert set(call_ids[: len(level)]) == set(level)
        del call_ids[: len(level)]
        sorter.done(*level)
    assert not call_ids


def test_handles_nulls_and_duplicate_rows(transcripts):
    steps = [(row.turn, row.step, row.errors) for row in transcripts[None]]
    assert steps == [
        (0, 0, []),
        (0, 0, []),
        (0, 1, []),
        (0, 2, []),
        (1, 0, []),
        (2, 0, []),
    ]
    assert transcripts[None][4].message == '{"content":null,"role":null}'


def test_accepts_empty_input_and_rejects_unsupported_schema(spark):
    assert link_tool_calls(make_turns_df(spark, {}), {}).isEmpty()
    with pytest.raises(ValueError, match="anyOf"):
        link_tool_calls(make_turns_df(spark, {}), {"tool": {"items": {"anyOf": []}}})
