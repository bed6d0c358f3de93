"""Linking tool calls in chats to their results, and writing both as canonical JSON.

Assistant messages call tools with ``{"tool_calls": [{"id": ..., "name": ..., "arguments": {...}}]}`` and
tool messages answer with ``{"tool_call_id": ..., "content": ...}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import json_schema

_CALLS = "tool_calls array<struct<id:string,name:string,arguments:string>>"
_RESULT = "tool_call_id string, content string"


def _problem(tools: dict[str, dict]) -> str:
    """SQL for the first thing wrong with a call, or null.  ``tools`` has a JSON schema for each tool.

    A tool takes no arguments but its properties, unless its schema has ``additionalProperties``.
    """
    cases = []
    for name, schema in tools.items():
        own = {k: v for k, v in schema.items() if (k, v) != ("type", "object")}  # arguments that aren't one have a problem already
        problem = json_schema.first_problem({"additionalProperties": False} | own, "parse_json(arguments)", "args")
        cases.append(f"WHEN {json_schema.quoted(name)} THEN {problem}")
    known = ", ".join(map(json_schema.quoted, tools)) or "NULL"
    return f"""CASE WHEN NOT coalesce(name IN ({known}), false) THEN 'unknown tool'
      WHEN args IS NULL THEN 'arguments are not a JSON object' ELSE CASE name {' '.join(cases) or 'WHEN NULL THEN NULL'} END END"""


def _position(turn: str, step: int) -> str:
    """SQL for a place in a conversation: in each turn, calls are step 0 and results step 1."""
    return f"named_struct('turn', {turn}, 'step', {step}, 'place', place)"


def link(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each tool call and each result that no call got, for ``messages`` (conv_id, turn, role, text).

    A result belongs to the latest call with its id in an earlier turn of its conversation, and a call
    gets the first of its results, so ids may be used again.  A result recorded before all calls with its
    id belongs to the first of them, which gets it if no later result came.

    ``position`` (of the call, or of a result that no call got) and ``result_position`` order the events of
    a conversation topologically: as recorded, but with no result before its call.  ``problem`` says what is wrong: with the arguments, ``no result``, ``no call``,
    or ``call already answered``.  ``json`` has sorted keys and no white space.

    Messages that aren't tool calls or results, among them null and empty texts, give no rows.  Repeated
    rows count once; other columns are ignored.
    """
    read = messages.select("conv_id", "turn", "role", "text")
    calls = read.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", _CALLS)["tool_calls"]).alias("place", "call")).selectExpr(
        "conv_id", "call.id", "turn", "true AS is_call", "place", "call.name", "call.arguments", "CAST(NULL AS string) AS result")
    results = read.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", _RESULT).alias("r")).selectExpr(
        "conv_id", "r.tool_call_id AS id", "turn", "false AS is_call", "0 AS place", "NULL AS name", "NULL AS arguments", "r.content AS result")
    events = calls.unionByName(results).where("id IS NOT NULL").distinct()
    same_id, recorded = Window.partitionBy("conv_id", "id"), ["turn", "is_call", "place", "name", "arguments", "result"]
    numbered = events.select(
        "*", F.sum(F.col("is_call").cast("int")).over(same_id.orderBy(*recorded).rowsBetween(Window.unboundedPreceding, 0)).alias("calls"),
        F.min(F.when(F.col("is_call"), F.col("turn"))).over(same_id).alias("first_call"), F.max("is_call").over(same_id).alias("has_call"))
    # Each call, then its results: those of later turns first.
    by_call = same_id.orderBy(F.greatest("calls", F.lit(1)), F.desc("is_call"), F.col("calls") == 0, *recorded)
    linked = numbered.select("*", F.lead(F.struct("is_call", "turn", "result")).over(by_call).alias("next"), F.lag("is_call").over(by_call).alias("after_call"))
    rows = linked.where("is_call OR NOT coalesce(after_call, false)").withColumns({
        "args": F.from_json("arguments", "map<string,variant>"),
        "result_turn": F.expr("IF(is_call, IF(next.is_call, NULL, next.turn), turn)"),
        "result": F.expr("IF(is_call, IF(next.is_call, NULL, next.result), result)")})
    canonical = "map_from_arrays(sort_array(map_keys(args)), transform(sort_array(map_keys(args)), k -> args[k]))"
    return rows.select(
        "conv_id", "turn", "place", "id", "name", "result_turn",
        F.expr(f"""CASE WHEN is_call THEN coalesce({_problem(tools)}, IF(result_turn IS NULL, 'no result', NULL))
          WHEN has_call THEN 'call already answered' ELSE 'no call' END""").alias("problem"),
        F.expr(f"""IF(is_call, to_json(named_struct('arguments', {canonical}, 'id', id, 'name', name, 'result', result)),
          to_json(named_struct('id', id, 'result', result)))""").alias("json"),
        F.expr(f"IF(is_call, {_position('turn', 0)}, {_position('greatest(turn, first_call)', 1)})").alias("position"),
        F.expr(f"IF(is_call AND result_turn IS NOT NULL, {_position('greatest(result_turn, turn)', 1)}, NULL)").alias("result_position"))
