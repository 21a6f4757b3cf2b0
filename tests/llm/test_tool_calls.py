"""Tests for tool call linking, ordering and validation, using synthetic chats and hand-computed results."""

import json

import pytest

from tests.llm import corpora
from vitalstream.frames import create_local_df
from vitalstream.llm.json_values import canonical, check_schema, parse, iter_violations
from vitalstream.llm.tool_calls import TOOL_CALLS_TYPE, format_tool_chats

MESSAGE_SCHEMA = (
    f"conv_id BIGINT, turn INT, role STRING, text STRING, tool_calls {TOOL_CALLS_TYPE}, "
    "tool_call_id STRING"
)
SUM_TOOL_SCHEMA = {
    "type": "object",
    "required": ["terms"],
    "additionalProperties": False,
    "properties": {
        "terms": {
            "type": "array",
            "minItems": 1,
            "items": {"type": "integer", "maximum": 9},
        },
        "unit": {"anyOf": [{"enum": ["m", 1]}, {"type": "string", "pattern": "^k"}]},
    },
}
TOOLS = {"sum": SUM_TOOL_SCHEMA, "ping": {"type": "object"}}


def make_tool_call(call_id, *depends_on, tool="ping", arguments=None):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_message(turn, *calls, conv=1, text=None):
    return conv, turn, "assistant", text, list(calls), None


def make_tool_message(turn, call_id, text="ok", conv=1):
    return conv, turn, "tool", text, None, call_id


def collect_formatted_rows(spark, rows):
    """Format the message rows and return the results in input order."""
    messages_df = create_local_df(
        spark, [(*row, i) for i, row in enumerate(rows)], f"{MESSAGE_SCHEMA}, no INT"
    )
    return format_tool_chats(messages_df.repartition(3), TOOLS).orderBy("no").collect()


def test_results_follow_calls_in_dependency_order(spark):
    sum_call = make_tool_call(
        "b", "c", tool="sum", arguments='{ "unit":"\\u006d", "terms": [1.0, 2e0] }'
    )
    rows = [
        (1, 0, "user", "Grüß dich\n", None, None),
        make_assistant_message(1, sum_call, make_tool_call("c"), make_tool_call("a")),
        make_tool_message(2, "a", "A"),
        make_tool_message(3, "b", "3"),
        make_tool_message(4, "c", None),
        make_tool_message(2, "a", "of another conversation", conv=2),
    ]
    results = collect_formatted_rows(spark, rows)
    assert [row.json for row in results[:5]] == [
        '[{"content":"Grüß dich\\n","role":"user"}]',
        '[{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{},"id":"c","name":"ping"},'
        '{"arguments":{"terms":[1,2],"unit":"m"},"id":"b","name":"sum"},'
        '{"arguments":{},"id":"a","name":"ping"}]},'
        '{"content":null,"role":"tool","tool_call_id":"c"},'
        '{"content":"3","role":"tool","tool_call_id":"b"},'
        '{"content":"A","role":"tool","tool_call_id":"a"}]',
        *["[]"] * 3,
    ]
    assert [row.problems for row in results] == [[]] * 5 + [["a: orphan_result"]]


def test_reports_all_validation_errors_and_preserves_content(spark):
    cases = [
        (
            make_assistant_message(
                1,
                make_tool_call("x", "y"),
                make_tool_call("y", "x"),
                make_tool_call("z"),
            ),
            ["x: cycle", "y: cycle"],
        ),
        *((make_tool_message(2, call_id, f"first {call_id}"), []) for call_id in "xyz"),
        (make_tool_message(3, "x", "second x"), ["x: duplicate_result"]),
        (
            make_assistant_message(4, make_tool_call("z"), None, make_tool_call(None)),
            ["z: duplicate_id", ": missing_id"],
        ),
        (
            make_assistant_message(5, make_tool_call("p", "z", "q")),
            ["p: unknown_dependency q", "p: missing_result"],
        ),
        (make_tool_message(5, "q", "early q"), []),
        (
            make_assistant_message(6, make_tool_call("q"), make_tool_call("q")),
            ["q: result_before_call", "q: duplicate_id"],
        ),
        (
            make_assistant_message(7, make_tool_call("r", tool=None, arguments="{")),
            ["r: unknown_tool", "r: unreadable_arguments", "r: missing_result"],
        ),
        (
            make_assistant_message(8, make_tool_call("s", tool="sum")),
            ["s: invalid_arguments $ required", "s: missing_result"],
        ),
    ]
    results = collect_formatted_rows(spark, [row for row, _ in cases])
    assert [row.problems for row in results] == [problems for _, problems in cases]
    assert results[0].call_order == ["z", "x", "y"]
    output_contents = [
        message["content"] for row in results for message in json.loads(row.json)
    ]
    assert sorted(output_contents, key=str) == sorted(
        (row[3] for row, _ in cases), key=str
    )


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    assistant_message = make_assistant_message(
        1, make_tool_call("a"), conv=None, text=""
    )
    long_text = "x" * 2_000_000
    results = collect_formatted_rows(
        spark,
        [
            assistant_message,
            assistant_message,
            *[make_tool_message(None, "a", long_text, None)] * 2,
            (None,) * 6,
        ],
    )
    assert [message["content"] for message in json.loads(results[0].json)] == [
        "",
        long_text,
    ]
    assert [row.json for row in results[1:]] == [
        results[0].json,
        "[]",
        "[]",
        '[{"content":null,"role":null}]',
    ]
    assert not any(row.problems for row in results)


def test_orders_long_dependency_chain(spark):
    chain = [
        make_tool_call(str(i), *([str(i + 1)] if i < 2_999 else []))
        for i in range(3_000)
    ]
    results = collect_formatted_rows(
        spark,
        [
            make_assistant_message(0, *chain),
            *(make_tool_message(i + 1, str(i)) for i in range(3_000)),
        ],
    )
    assert results[0].call_order == [str(i) for i in reversed(range(3_000))]
    assert not any(row.problems for row in results)


def test_handles_empty_input(spark):
    assert collect_formatted_rows(spark, []) == []


def test_handles_conflicting_columns(spark):
    messages_df = create_local_df(
        spark, [make_assistant_message(1, make_tool_call("a"))], MESSAGE_SCHEMA
    )
    result = format_tool_chats(
        corpora.with_conflicting_columns(messages_df, "json", "place"), TOOLS
    )
    added_columns = ("place", "json", "call_order", "problems")
    corpora.assert_conflicting_columns_preserved(
        result, *messages_df.columns, *added_columns
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"terms": [9], "unit": "km"}', []),
        ('{"terms": [], "unit": true}', ["$.terms minItems", "$.unit anyOf"]),
        ('{"terms": [true, 1.5]}', ["$.terms[0] type", "$.terms[1] type"]),
        ('{"terms": [1, 10]}', ["$.terms[1] maximum"]),
        ('{"other": 1}', ["$ required", "$.other not allowed"]),
        ("[]", ["$ type"]),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert list(iter_violations(parse(arguments), SUM_TOOL_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text",
    ["", '{"a": 1, "a": 1}', "NaN", "1e999", '"\\ud800"', "[" * 5_000 + "]" * 5_000],
    ids=len,
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_json_canonicalization_is_idempotent():
    text = canonical(parse('{"b": [0.10, -0.0, 1E2], "a": "\\u00e9\\/"}'))
    assert text == canonical(parse(text)) == '{"a":"é/","b":[0.1,0,100]}'


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
