"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from veleta.llm.json_schema import find_violations
from veleta.llm.tool_calls import link_tool_calls

TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOL_SCHEMAS = {
    "ping": {"type": "object"},
    "forecast": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
            "units": {"enum": ["métrico", 1]},
            "stops": {"type": "array", "maxItems": 2, "items": {"required": ["a.b"]}},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def call(call_id, *depends_on, name="ping", **extra_fields):
    return {"id": call_id, "name": name, "depends_on": depends_on, **extra_fields}


def asks(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["step", "calls", "json", "call_id"], F.lit("mine")
    )
    return link_tool_calls(
        spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns),
        TOOL_SCHEMAS,
    )


def test_serializes_conversation_in_order_as_canonical_json(spark):
    rows = [
        (1, 0, "user", 'Is it "cold"?\n', None, None),
        asks(
            1,
            1,
            call("b", "a", name="forecast", arguments={"days": 2, "city": "Bogotá"}),
            call("a", arguments='{"z": {"y": 1.50, "x": null},\n "é": [], "Z": 1}'),
        ),
        make_tool_response(1, 2, "b", '{"max": 19, "dry": false}'),
        make_tool_response(1, 3, "a", "not json"),
        (1, 4, "assistant", "No.", None, None),
    ]
    actual = sorted(run_link_tool_calls(spark, rows).collect())
    assert [row.json for row in actual] == [
        r'{"content":"Is it \"cold\"?\n","role":"user","type":"message"}',
        '{"role":"assistant","type":"message"}',
        '{"arguments":{"Z":1,"z":{"x":null,"y":1.5},"é":[]},"id":"a","name":"ping","type":"call"}',
        '{"content":"not json","id":"a","name":"ping","type":"result"}',
        '{"arguments":{"city":"Bogotá","days":2},"depends_on":["a"],"id":"b","name":"forecast",'
        '"type":"call"}',
        '{"content":{"dry":false,"max":19},"id":"b","name":"forecast","type":"result"}',
        '{"content":"No.","role":"assistant","type":"message"}',
    ]
    assert not any(row.problems for row in actual)


def test_calls_are_topologically_sorted_in_random_dags(spark, as_if_large):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 60, 2):
        call_ids = [f"{turn}.{i}" for i in range(8)]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-10:], min(len(dependencies), 2)
            )
        rows.append(
            asks(
                1,
                turn,
                *[
                    call(i, *dependencies[i])
                    for i in rng.sample(call_ids, len(call_ids))
                ],
            )
        )
        rows += [make_tool_response(1, 99, call_id) for call_id in call_ids]
    actual = sorted(run_link_tool_calls(spark, rows).collect())
    positions = {(row.kind, row.call_id): index for index, row in enumerate(actual)}
    assert not any(row.problems for row in actual)
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )


def test_reports_validation_errors_without_dropping_rows(spark):
    rows = [
        asks(
            1,
            0,
            call("a", "b"),
            call("b", "a"),
            call("c", "a"),
            call("d", "later", None),
        ),
        *[make_tool_response(1, 1, call_id) for call_id in "abcd"],
        asks(
            1, 2, call("later", name="pong"), call(None), call("cut", arguments='{"a":')
        ),
        make_tool_response(1, 1, "cut", None),
        *[asks(2, 0, call("a"))] * 2,
        *[make_tool_response(2, 1, "a")] * 2,
        make_tool_response(2, 1, "b"),
        make_tool_response(None, None, None),
        (3, 0, "assistant", "x" * 100_000, "[{", None),
        (None, None, None, None, None, None),
    ]
    actual = run_link_tool_calls(spark, rows).collect()
    errors = [
        (row.conv_id, row.kind, row.call_id, *row.problems)
        for row in actual
        if row.problems
    ]
    assert len(actual) == len(rows) + 9
    assert sorted(errors, key=repr) == [
        (1, "call", "a", "dependency_cycle"),
        (1, "call", "b", "dependency_cycle"),
        (1, "call", "c", "dependency_cycle"),
        (1, "call", "cut", "malformed_arguments"),
        (1, "call", "d", "unknown_dependency"),
        (1, "call", "later", "no_result", "unknown_tool"),
        (1, "call", None, "missing_id", "no_result"),
        (1, "result", "cut", "precedes_call"),
        *[(2, "call", "a", "duplicate_id")] * 2,
        *[(2, "result", "a", "duplicate_id", "duplicate_result")] * 2,
        (2, "result", "b", "no_call"),
        (3, "message", None, "malformed_calls"),
        (None, "message", None, "missing_conversation", "missing_turn", "missing_role"),
        (None, "result", None, "no_call"),
    ]


def test_validates_arguments_against_each_json_schema_keyword(spark):
    cases = {
        '{"city": "Cali", "days": 7.0, "units": "métrico", "stops": [{"a.b": 1}, 2]}': [],
        '{"city": "Cali", "days": null, "units": 1}': [],
        "{}": ["$.city: required"],
        "[]": ["$: type"],
        '{"city": null, "extra": 1}': ["$: additionalProperties", "$.city: type"],
        '{"city": "c", "days": "3"}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: type",
        ],
        '{"city": "Cali", "days": 0.5}': ["$.days: type", "$.days: minimum"],
        '{"city": "Cali", "days": 8, "units": "1"}': [
            "$.days: maximum",
            "$.units: enum",
        ],
        '{"city": "Cali", "stops": [{}, {}, {}]}': [
            "$.stops: maxItems",
            "$.stops[].a.b: required",
        ],
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations_df = arguments_df.select(
        "text", find_violations(F.parse_json("text"), TOOL_SCHEMAS["forecast"])
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"properties": {"a": {"oneOf": []}}})


def test_handles_empty_table_and_uses_no_python_udfs(spark, plan_of):
    linked_df = run_link_tool_calls(spark, [])
    assert "EvalPython" not in plan_of(linked_df) and linked_df.count() == 0
