"""Tests for tool-call linking using hand-written cases. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from tests.llm.corpus import get_physical_plan
from tidegauge.llm.chat import format_conversations, link_messages
from tidegauge.llm.json_schema import find_violations

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "x": {"type": "integer", "minimum": 0},
        "unit": {"enum": ["m", 1, None]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "string", "pattern": "^t"},
        },
        "note": {"type": ["object", "null"], "required": ["by"]},
    },
    "required": ["x"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD_TOOL_SCHEMA, "any": {}}


def call(call_id, *dependencies, name="any", **arguments):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments,
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="ok"):
    return json.dumps({"tool_call_id": call_id, "content": content})


INVALID_CONVERSATIONS = {
    "unanswered_call": [("assistant", call("a"))],
    "orphan_result": [("tool", result("a"))],
    "malformed_result": [("tool", "not json")],
    "malformed_call": [
        ("assistant", '<tool_call>{"id": 1</tool_call> and <tool_call>{}')
    ],
    "unknown_tool": [("assistant", call("a", name="nope")), ("tool", result("a"))],
    "invalid_arguments $.x: required": [
        ("assistant", call("a", name="add")),
        ("tool", result("a")),
    ],
    "repeated_call_id": [
        ("assistant", call("a")),
        ("assistant", call("a")),
        ("tool", result("a")),
    ],
    "repeated_result": [
        ("assistant", call("a")),
        ("tool", result("a")),
        ("tool", result("a")),
    ],
    "unknown_dependency": [("assistant", call("a", "z")), ("tool", result("a"))],
    "later_dependency": [
        *(("assistant", text) for text in (call("a", "b"), call("b"))),
        *(("tool", result(call_id)) for call_id in "ab"),
    ],
    "dependency_cycle": [
        ("assistant", call("a", "b") + call("b", "a")),
        *(("tool", result(call_id)) for call_id in "ab"),
    ],
}


def generate_dependency_graph():
    rng = random.Random(11)
    graph = {
        f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.15] for n in range(30)
    }
    return dict(rng.sample(list(graph.items()), len(graph)))


@pytest.fixture(scope="module")
def formatted(spark):
    graph = generate_dependency_graph()
    rows = [
        (1, 0, "user", 'Add "é"\n'),
        (
            1,
            1,
            "assistant",
            f"On it. {call('b', 'a', name='add', x=2, unit='m')}\n{call('a')}",
        ),
        (1, 2, "tool", result("b", {"z": 1.50, "a": [True]})),
        (1, 3, "assistant", "Done."),
        (1, 9, "tool", result("a")),
        (
            2,
            0,
            "assistant",
            "".join(call(name, *dependencies) for name, dependencies in graph.items()),
        ),
        *((2, 1, "tool", result(name)) for name in graph),
        (None, None, None, None),
        (None, 0, "user", ""),
        (None, 1, "assistant", "long " * 200_000),
        *(
            (conv_id, turn, *message)
            for conv_id, messages in enumerate(INVALID_CONVERSATIONS.values(), 100)
            for turn, message in enumerate(messages)
        ),
    ]
    turns = spark.createDataFrame(rows * 2, TURNS_SCHEMA).selectExpr(
        "*", "1 AS message", "2 AS json"
    )
    return format_conversations(turns, TOOLS).orderBy("conv_id", "first_turn").collect()


def test_calls_are_ordered_and_followed_by_their_results(formatted):
    calls = [
        {"arguments": {}, "id": "a", "name": "any"},
        {
            "arguments": {"x": 2, "unit": "m"},
            "depends_on": ["a"],
            "id": "b",
            "name": "add",
        },
    ]
    messages = [
        {"role": "user", "content": 'Add "é"\n'},
        {"role": "assistant", "content": "On it.", "tool_calls": calls},
        {"role": "tool", "content": "ok", "name": "any", "tool_call_id": "a"},
        {
            "role": "tool",
            "content": '{"a":[true],"z":1.5}',
            "name": "add",
            "tool_call_id": "b",
        },
        {"role": "assistant", "content": "Done."},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert [tuple(row) for row in formatted if row.conv_id == 1] == [
        (1, 0, 0, expected_json, 5, 2, [])
    ]


def test_calls_are_topologically_sorted(formatted):
    (row,) = (row for row in formatted if row.conv_id == 2)
    assistant_message, *results = json.loads(row.json)["messages"]
    call_order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
    assert [
        message["tool_call_id"] for message in results
    ] == call_order and not row.problems
    for name, dependencies in generate_dependency_graph().items():
        assert set(dependencies) <= set(call_order[: call_order.index(name)])


def test_reports_each_problem_without_dropping_messages(formatted):
    assert [
        (row.problems, row.n_messages)
        for row in formatted[-len(INVALID_CONVERSATIONS) :]
    ] == [
        ([problem], len(messages))
        for problem, messages in INVALID_CONVERSATIONS.items()
    ]


def test_preserves_nulls_and_long_texts(formatted):
    assert [
        json.loads(row.json)["messages"] for row in formatted if row.conv_id is None
    ] == [
        [{}],
        [
            {"content": "", "role": "user"},
            {"content": "long " * 200_000, "role": "assistant"},
        ],
    ]


def test_splits_long_and_skewed_conversations_into_bounded_rows(spark):
    turn_numbers = [*range(40), *[21] * 400]
    rows = [(1, turn, "user", f"{turn} {n}") for n, turn in enumerate(turn_numbers)]
    parts = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), TOOLS, segment_turns=8
    )
    assert "Python" not in get_physical_plan(
        parts
    ) and "Arrow" not in get_physical_plan(parts)
    parts = sorted(parts.collect())
    texts = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert sorted(texts) == sorted(row[3] for row in rows)
    assert [int(text.split()[0]) for text in texts] == sorted(turn_numbers)
    assert max(row.n_messages for row in parts) < 64


def test_reports_problems_per_message(spark):
    rows = [
        (None, None, "assistant", call("b", "a", "z", name="nope") + call("a")),
        (None, 1, "user", "Well?"),
        *[(None, 2, "tool", result("a"))] * 2,
        (None, 3, "tool", result("a", "again")),
    ]
    linked = link_messages(spark.createDataFrame(rows, TURNS_SCHEMA), TOOLS).orderBy(
        "place"
    )
    assert [(row.role, row.n_calls, row.problems) for row in linked.collect()] == [
        ("assistant", 2, ["unanswered_call", "unknown_dependency", "unknown_tool"]),
        *[("tool", 0, [])] * 2,
        ("user", 0, []),
        ("tool", 0, ["repeated_result"]),
    ]


def test_results_and_problems_are_in_same_part_as_their_call(spark):
    call_ids = [f"c{n}" for n in range(60)]
    rows = [
        (1, 0, "assistant", call(name, *["z"] * (name == "c7"))) for name in call_ids
    ]
    rows += [(1, 100 + n, "tool", result(name)) for n, name in enumerate(call_ids)]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    parts = format_conversations(turns, TOOLS, segment_turns=4).collect()
    assert len(parts) > 1 and sum(row.n_messages for row in parts) == len(rows)
    for row in parts:
        messages = json.loads(row.json)["messages"]
        part_call_ids = [message["tool_calls"][0]["id"] for message in messages[::2]]
        assert [message["tool_call_id"] for message in messages[1::2]] == part_call_ids
        assert row.problems == ["unknown_dependency"] * ("c7" in part_call_ids)


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA), {}).collect()
        == []
    )


def test_validates_arguments_against_json_schema(spark):
    expected = {
        '{"x": 3.0, "unit": null, "tags": ["t1"], "note": null}': [],
        '{"x": "3", "unit": "1"}': ["$.x: type", "$.unit: enum"],
        '{"x": -1.5, "y": 0}': ["$: additionalProperties", "$.x: type", "$.x: minimum"],
        '{"x": null, "note": {}}': ["$.x: type", "$.note.by: required"],
        '{"x": 0, "tags": ["a", null, 2]}': [
            "$.tags: maxItems",
            "$.tags[]: pattern",
            "$.tags[]: type",
        ],
        "[1]": ["$: type"],
    }
    df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert (
        dict(
            df.select(
                "text", find_violations(parse_json("text"), ADD_TOOL_SCHEMA)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"oneOf": []})
