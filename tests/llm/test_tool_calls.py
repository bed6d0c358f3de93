import json

import pytest

from quadforge.llm import tool_calls

TOOLS = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "o": {"type": "object"}}, "required": ["q"]}}
ROWS = "conv_id bigint, turn bigint, role string, text string, id string, result string"


def call(*calls):
    return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})


def test_calls_are_linked_checked_and_written(spark):
    # Made-up chat turns.
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    rows = [
        (1, 0, "user", "hello"), (1, 1, "assistant", call(("b", "find", {"q": "x", "o": {"z": 1, "a": [True]}, "n": 3}), ("a", "find", {"n": 1}))),
        (1, 2, "tool", answer("a", "two")), (1, 3, "tool", answer("b", "É")), (1, 4, "tool", answer("b", "late")),
        (1, 5, "assistant", call(("c", "find", {"q": 7}), ("d", "other", {}), ("e", "find", {"q": "", "w": 1}), ("f", "find", {"q": "y"}))),
        (1, 6, "assistant", "plain text"), (2, 1, "tool", answer("b", "elsewhere")), (2, 2, "assistant", None), (None, None, None, None),
    ]
    df = spark.createDataFrame([(*r, "", "") for r in [*rows, rows[1]]], ROWS)
    found = tool_calls.link(df, TOOLS).collect()
    late = [r for r in found if r.problem == "call already answered"]
    assert [(r.conv_id, r.turn, r.json) for r in late] == [(1, 4, '{"id":"b","result":"late"}')]
    got = {(r.conv_id, r.id): r for r in found if r not in late}
    assert len(got) == len(found) - 1
    assert {k: r.problem for k, r in got.items()} == {
        (1, "a"): "argument missing", (1, "b"): None, (1, "c"): "argument of wrong type", (1, "d"): "unknown tool",
        (1, "e"): "argument unknown", (1, "f"): "no result", (2, "b"): "no call"}
    assert got[1, "b"].json == '{"arguments":{"n":3,"o":{"a":[true],"z":1},"q":"x"},"id":"b","name":"find","result":"É"}'
    assert tool_calls.link(df.limit(0), TOOLS).count() == 0


def test_an_id_used_in_every_turn_links_each_call_to_its_own_result(spark):
    # Made-up chat turns.
    rows = []
    for turn in (0, 2, 4):
        rows += [(1, turn, "assistant", call(("call_0", "find", {"q": str(turn)})), "", ""),
                 (1, turn + 1, "tool", json.dumps({"tool_call_id": "call_0", "content": f"answer {turn}"}), "", "")]
    got = tool_calls.link(spark.createDataFrame(rows, ROWS), TOOLS).collect()
    assert sorted((r.turn, r.result_turn, r.problem, json.loads(r.json)["result"]) for r in got) == [
        (t, t + 1, None, f"answer {t}") for t in (0, 2, 4)]


def test_arguments_are_checked_against_the_whole_schema(spark):
    point = {"type": "object", "properties": {"x": {"type": "number", "minimum": 0}}, "required": ["x"], "additionalProperties": False}
    tools = {"draw": {"type": "object", "properties": {
        "unit": {"enum": ["mm", "it's", 1, None]}, "points": {"type": "array", "items": point, "maxItems": 2}, "any": {}, "size": {"type": ["integer", "null"]},
        "code": {"type": "string", "pattern": r"^\d+$", "minLength": 2}, "way": {"anyOf": [{"type": "boolean"}, {"type": "integer", "exclusiveMaximum": 5}]},
        "one": {"oneOf": [{"type": "integer"}, {"minimum": 3}]}, "no": {"not": {"type": "string"}}, "set": {"uniqueItems": True}}}}
    cases = [
        ({}, None), ({"unit": "mm"}, None), ({"unit": "it's"}, None), ({"unit": None}, None), ({"unit": 1.0}, None), ({"unit": "cm"}, "argument value not allowed"),
        ({"points": [{"x": 1}, {"x": 0.5}]}, None), ({"points": [{"x": 1}, {"x": -0.5}]}, "argument out of range"), ({"points": [{}]}, "argument missing"),
        ({"points": [{"x": 1, "y": 1}]}, "argument unknown"), ({"points": [{"x": "1"}]}, "argument of wrong type"), ({"points": [{"x": 1}] * 3}, "argument of wrong length"),
        ({"points": [3]}, "argument of wrong type"), ({"any": [1, {}]}, None), ({"size": None}, None), ({"size": 2.0}, None), ({"size": 2.5}, "argument of wrong type"),
        ({"code": "12"}, None), ({"code": "1"}, "argument of wrong length"), ({"code": "1x"}, "argument of wrong form"), ({"way": True}, None), ({"way": 4}, None),
        ({"way": 5}, "argument value not allowed"), ({"one": 2}, None), ({"one": 4}, "argument value not allowed"), ({"no": 1}, None),
        ({"no": ""}, "argument value not allowed"), ({"set": [1, 2]}, None), ({"set": [1, 1]}, "argument value not allowed"), ({"other": 1}, "argument unknown"),
    ]
    # Made-up chat turns.
    rows = [(i, 0, "assistant", call(("a", "draw", a)), "", "") for i, (a, _) in enumerate(cases)]
    got = dict(tool_calls.link(spark.createDataFrame(rows, ROWS), tools).select("conv_id", "problem").collect())
    assert [(a, got[i]) for i, (a, _) in enumerate(cases)] == [(a, p or "no result") for a, p in cases]
    with pytest.raises(ValueError, match="unsupported JSON schema keywords: \\$ref"):
        tool_calls.link(spark.createDataFrame(rows, ROWS), {"draw": {"properties": {"a": {"$ref": "#/b"}}}})


def test_results_recorded_too_early_come_after_their_calls(spark):
    # Made-up chat turns.
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    rows = [(1, 1, "tool", answer("a", "early")), (1, 2, "assistant", call(("a", "find", {"q": "x"}), ("b", "find", {"q": "y"}))),
            (1, 2, "tool", answer("b", "same turn")), (1, 3, "assistant", call(("a", "find", {"q": "z"}))), (1, 4, "tool", answer("a", "in time")),
            (2, 1, "tool", answer("a", "early")), (2, 2, "assistant", call(("a", "find", {"q": "x"}))), (2, 3, "tool", answer("a", "in time"))]
    got = tool_calls.link(spark.createDataFrame([(*r, "", "") for r in rows], ROWS), TOOLS).collect()
    assert sorted((r.conv_id, r.turn, r.id, r.problem or "", json.loads(r.json)["result"]) for r in got) == [
        (1, 2, "a", "", "early"), (1, 2, "b", "", "same turn"), (1, 3, "a", "", "in time"),
        (2, 1, "a", "call already answered", "early"), (2, 2, "a", "", "in time")]
    events = [(p, n) for r in got if r.conv_id == 1 for p, n in ((r.position, f"call {r.id}"), (r.result_position, f"result {r.id}"))]
    assert [n for _, n in sorted(events)] == ["call a", "call b", "result a", "result b", "call a", "result a"]
