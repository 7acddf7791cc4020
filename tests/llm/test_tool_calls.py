"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tests.support import sorted_rows
from weftmart.llm import tool_calls
from weftmart.llm.json_schema import find_schema_violations
from weftmart.llm.tool_calls import link_tool_calls, render_conversations

TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}

SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
        "n.1": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
        "mode": {"enum": ["x", 2]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["k"], "type": "object"},
        },
        "flags": {"additionalProperties": {"type": "boolean"}},
    },
}
EXPECTED_VIOLATIONS = {
    '{"q": "ab", "n.1": 5.0, "mode": 2, "tags": [{"k": null}], "flags": {"a": true}}': [],
    '{"q": "a😀😀", "n.1": null, "flags": 3}': [],
    "{}": ["$.q: required"],
    "[]": ["$: type"],
    '{"q": 12, "z": 1}': ["$: additionalProperties", "$.q: type"],
    '{"q": null}': ["$.q: type"],
    '{"q": "b"}': ["$.q: pattern", "$.q: minLength"],
    '{"q": "abcd", "n.1": 0.5}': ["$.q: maxLength", "$.n.1: type", "$.n.1: minimum"],
    '{"q": "ab", "n.1": "9", "mode": "2"}': ["$.n.1: type", "$.mode: enum"],
    '{"q": "ab", "n.1": 6, "flags": {"a": 1}}': ["$.n.1: maximum", "$.flags.*: type"],
    '{"q": "ab", "tags": [{}, {}, 1]}': [
        *("$.tags: maxItems", "$.tags[].k: required", "$.tags[]: type")
    ],
}


def make_tool_call(call_id, *depends_on, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return "tool_call", json.dumps(body)


def result(call_id, content=0):
    return "tool_result", json.dumps({"id": call_id, "content": content})


def run_link_tool_calls(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = dict.fromkeys(
        ["row_no", "position", "errors", "call_id", "name"], lit("x")
    )
    return link_tool_calls(turns_df.withColumns(extra_columns), TOOLS)


def make_conversation(*turns, conv_id=1):
    return [(conv_id, turn_no, *turn) for turn_no, turn in enumerate(turns)]


def test_schema_violations(spark):
    json_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_VIOLATIONS], "text string"
    )
    violations_df = json_df.select(
        "text", find_schema_violations(parse_json("text"), SCHEMA)
    )
    assert dict(violations_df.collect()) == EXPECTED_VIOLATIONS
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("text"), {"oneOf": []})


def test_calls_are_ordered_by_dependency_and_rendered_as_canonical_json(spark):
    rows = make_conversation(
        ("user", 'Say "é"\n'),
        result("b", {"z": [1, None], "a": 2.50}),
        make_tool_call("b", "a", "a", arguments='{ "z": {"y": 1, "x": 2}, "n": 3 }'),
        ("assistant", "Wait."),
        make_tool_call("a"),
        ("assistant", "Done."),
        result("a"),
    )
    base_call = {"role": "tool_call", "name": "add"}
    base_result = {"role": "tool_result", "name": "add"}
    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": "Wait."},
        {**base_call, "id": "a", "arguments": {}},
        {**base_result, "id": "a", "content": 0},
        {
            **base_call,
            "id": "b",
            "depends_on": ["a"],
            "arguments": {"z": {"y": 1, "x": 2}, "n": 3},
        },
        {**base_result, "id": "b", "content": {"z": [1, None], "a": 2.5}},
        {"role": "assistant", "content": "Done."},
    ]
    to_canonical_json = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), ensure_ascii=False
    ).encode
    assert sorted_rows(
        render_conversations(run_link_tool_calls(spark, rows), per_part=5)
    ) == [
        (1, 0, to_canonical_json({"messages": expected[:5]}), True),
        (1, 1, to_canonical_json({"messages": expected[5:]}), True),
    ]


def test_reports_all_errors_without_dropping_rows(spark):
    cases = [
        (make_tool_call("a", "b"), ["no_result", "cyclic_dependency"]),
        (make_tool_call("b", "a"), ["no_result", "cyclic_dependency"]),
        (
            make_tool_call("c", "a", "gone"),
            ["no_result", "unknown_dependency", "cyclic_dependency"],
        ),
        (
            make_tool_call("d", "d", name="other"),
            ["no_result", "cyclic_dependency", "unknown_tool"],
        ),
        (make_tool_call("e", arguments={"n": "1"}), ["$.n: type"]),
        (make_tool_call("e"), ["duplicate"]),
        (result("e"), []),
        (result("e"), ["duplicate"]),
        (result("f"), ["no_call"]),
        (("tool_call", '{"id": "g"} x'), ["malformed"]),
        (("tool_result", "{}"), ["malformed"]),
        (("tool_call", None), ["malformed"]),
    ]
    rows = make_conversation(*(turn for turn, _ in cases)) + make_conversation(
        make_tool_call("f"), result("f"), conv_id=2
    )
    actual = sorted_rows(
        run_link_tool_calls(spark, rows), "conv_id", "position", "turn", "errors"
    )
    assert actual[:-2] == [(1, n, n, errors) for n, (_, errors) in enumerate(cases)]
    assert actual[-2:] == [(2, 0, 0, []), (2, 1, 1, [])]


def test_shuffled_dependency_graphs_are_sorted_topologically(spark, as_if_large):
    rng, rows = random.Random(1), []
    for conv_id, size in enumerate([400, 8, 8, 8]):
        upstream_ids = [
            [str(n) for n in range(size) if n % 4 < layer] for layer in range(4)
        ]
        turns = [
            make_tool_call(str(n), *rng.sample(upstream_ids[n % 4], min(2, n % 4)))
            for n in range(size)
        ]
        turns += [result(str(n)) for n in range(size)]
        rows += make_conversation(*rng.sample(turns, len(turns)), conv_id=conv_id)
    actual = sorted_rows(
        run_link_tool_calls(spark, rows), "conv_id", "position", "message", "errors"
    )
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    completed_calls = set()
    for (conv_id, _, tool_call, errors), next_row in zip(
        actual[::2], actual[1::2], strict=True
    ):
        tool_call, tool_result = json.loads(tool_call), json.loads(next_row[2])
        assert not errors and (tool_result["role"], tool_result["id"]) == (
            "tool_result",
            tool_call["id"],
        )
        assert {
            (conv_id, dep_id) for dep_id in tool_call.get("depends_on", ())
        } <= completed_calls
        completed_calls.add((conv_id, tool_call["id"]))


def test_long_reversed_dependency_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_advance = tool_calls._advance
    monkeypatch.setattr(
        tool_calls,
        "_advance",
        lambda *args: iterations.append(1) or original_advance(*args),
    )
    chain = [
        make_tool_call("0"),
        *(make_tool_call(str(n), str(n - 1), "0") for n in range(1, 200)),
    ]
    cyclic_calls = [make_tool_call(str(n), str((n + 1) % 7)) for n in range(9)]
    rows = make_conversation(*reversed(chain)) + make_conversation(
        *cyclic_calls, conv_id=2
    )
    actual = sorted_rows(
        run_link_tool_calls(spark, rows), "conv_id", "position", "call_id", "errors"
    )
    assert actual[:200] == [(1, n, str(n), ["no_result"]) for n in range(200)]
    assert actual[200:] == [
        (2, n, str(n), ["no_result", "cyclic_dependency"]) for n in range(9)
    ]
    assert len(iterations) <= 10


def test_handles_nulls_ties_and_duplicates(spark):
    long_text = "x" * 500_000
    rows = [
        (None, None, None, None),
        (None, 3, "user", ""),
        *[(1, 0, "user", long_text)] * 2,
    ]
    assert sorted_rows(
        run_link_tool_calls(spark, rows), "conv_id", "position", "message"
    ) == [
        *((1, n, f'{{"content":"{long_text}","role":"user"}}') for n in (0, 1)),
        (None, 0, '{"content":"","role":"user"}'),
        (None, 1, "{}"),
    ]
    assert run_link_tool_calls(spark, []).count() == 0
