"""Tests for tool call linking, ordering, validation and serialization, using synthetic chats."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subsight.llm.chat import format_conversations
from subsight.llm.queries import read_table
from subsight.llm.tool_calls import (
    canonical_json,
    check_schema,
    parse_json,
    prepare_calls,
)
from tests.helpers import HOT_KEY_TEST_SETTINGS

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {
    "locate": True,
    "weather": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2},
            "days": {"type": "integer", "minimum": 1},
            "units": {"type": "array", "items": {"enum": ["C", "F"]}},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def make_tool_call_message(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls), None)


def result(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, None, call_id)


def collect_formatted_messages(spark, rows):
    extra_columns = dict.fromkeys(
        ["message", "rank", "json", "errors", "call_id"], F.lit("extra")
    )
    messages = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
    return (
        format_conversations(messages, TOOLS).orderBy("conv_id", "position").collect()
    )


def test_orders_calls_by_dependency_followed_by_results(spark):
    weather_call = ("w", "weather", '{ "days": 2.0, "city": {"$result": "l"} }')
    rows = [
        (1, 0, "user", 'Rain "here"?\n☂', None, None),
        make_tool_call_message(1, 1, weather_call, ("l", "locate", None)),
        result(1, 2, "w", "dry"),
        (1, 3, "assistant", "No.", [], None),
        result(1, 4, "l", "Oslo"),
    ]
    actual = collect_formatted_messages(spark, rows)
    assert [(row.position, row.turn, row.errors) for row in actual] == [
        (position, turn, []) for position, turn in enumerate([0, 1, 4, 2, 3])
    ]
    assert [row.json for row in actual[:3]] == [
        '{"content":"Rain \\"here\\"?\\n☂","role":"user"}',
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{},"id":"l","name":"locate"},'
        '{"arguments":{"city":{"$result":"l"},"days":2},"id":"w","name":"weather"}]}',
        '{"content":"Oslo","role":"tool","tool_call_id":"l"}',
    ]


def test_reports_linking_errors_without_dropping_messages(spark):
    rows = [
        make_tool_call_message(1, 0, ("a", "locate", '{"near": {"$result": "b"}}')),
        result(1, 1, "a"),
        result(1, 2, "a", "again"),
        make_tool_call_message(1, 3, ("b", "locate", '{"near": {"$result": "a"}}')),
        make_tool_call_message(
            1, 4, ("a", "locate", "{}"), (None, "locate", "{}"), None
        ),
        result(2, 0, "b"),
        result(2, 0, "b"),
        (None, 5, None, "x" * 500_000, None, None),
        (None, 5, "user", "", None, None),
        (None, None, None, None, None, None),
    ]
    assert [
        (r.conv_id, r.position, r.turn, r.errors)
        for r in collect_formatted_messages(spark, rows)
    ] == [
        (None, 0, None, []),
        (None, 1, 5, []),
        (None, 2, 5, []),
        (1, 0, 0, ["unmet_dependency"]),
        (1, 1, 1, []),
        (1, 2, 2, ["duplicate_result"]),
        (1, 3, 3, ["missing_result"]),
        (1, 4, 4, ["duplicate_id", "missing_id"]),
        (2, 0, 0, ["orphan_result"]),
    ]
    assert collect_formatted_messages(spark, []) == []


def test_errors_are_scoped_to_their_conversation(spark):
    rows = [
        make_tool_call_message(conv_id, 0, ("c", "locate", "{}"))
        for conv_id in range(300)
    ]
    rows += [result(conv_id, 1, "c") for conv_id in range(300) if conv_id % 10]
    errors_by_conv_id = {
        row.conv_id: row.errors
        for row in collect_formatted_messages(spark, rows)
        if row.errors
    }
    assert errors_by_conv_id == dict.fromkeys(range(0, 300, 10), ["missing_result"])


def test_orders_long_conversation_across_chunks(spark, configure):
    configure(HOT_KEY_TEST_SETTINGS)
    rows = [make_tool_call_message(1, n, (f"c{n}", "locate", "{}")) for n in range(200)]
    rows += [result(1, 1000 - n, f"c{n}") for n in range(200)]
    expected_turns = [turn for n in range(200) for turn in (n, 1000 - n)]
    assert [
        (row.position, row.turn) for row in collect_formatted_messages(spark, rows)
    ] == list(enumerate(expected_turns))


def test_conversations_without_tools_round_trip(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    actual = format_conversations(turns, {}).orderBy("conv_id", "position").collect()
    assert [(row.conv_id, json.loads(row.json)) for row in actual] == [
        (row.conv_id, {"role": row.role, "content": row.text})
        for row in turns.orderBy("conv_id", "turn").collect()
    ]


@pytest.mark.parametrize(
    ("name", "arguments", "error"),
    [
        ("weather", "{}", "invalid_arguments $: required"),
        ("weather", "[]", "invalid_arguments $: type"),
        ("weather", '{"city": "X"}', "invalid_arguments $.city: minLength"),
        ("weather", '{"city": "Rome", "days": true}', "invalid_arguments $.days: type"),
        ("weather", '{"city": "Rome", "days": 0}', "invalid_arguments $.days: minimum"),
        (
            "weather",
            '{"city": "Rome", "units": ["C", "K"]}',
            "invalid_arguments $.units[1]: enum",
        ),
        (
            "weather",
            '{"city": "Rome", "wind": 1}',
            "invalid_arguments $.wind: not allowed",
        ),
        ("locate", '{"a": 1, "a": 2}', "malformed_arguments"),
        ("locate", '{"a": NaN}', "malformed_arguments"),
        ("locate", '{"a": "\\ud800"}', "malformed_arguments"),
        pytest.param(
            "locate", "[" * 5000 + "]" * 5000, "malformed_arguments", id="deep"
        ),
        (None, "{}", "unknown_tool"),
    ],
)
def test_validates_tool_call_arguments(name, arguments, error):
    (call,) = prepare_calls([{"id": "c", "name": name, "arguments": arguments}], TOOLS)
    assert call.errors == [error]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"city": {"oneOf": []}}})


@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_calls_are_topologically_sorted_or_flagged_as_cyclic(dependencies):
    arguments = [
        json.dumps([{"$result": str(dep)} for dep in deps]) for deps in dependencies
    ]
    calls = [
        {"id": str(n), "name": "locate", "arguments": args}
        for n, args in enumerate(arguments)
    ]
    resolved = set()
    for call in prepare_calls(calls, TOOLS):
        assert call.errors == (
            [] if dependencies[int(call.call_id)] <= resolved else ["dependency_cycle"]
        )
        resolved |= set() if call.errors else {int(call.call_id)}


def test_equivalent_json_has_same_canonical_form():
    json_variants = ['{"b": [1e2, 0.50], "a": "\\u00e9"}', '{"a":"é","b":[100,5e-1]}']
    assert {canonical_json(parse_json(text)) for text in json_variants} == {
        '{"a":"é","b":[100,0.5]}'
    }
