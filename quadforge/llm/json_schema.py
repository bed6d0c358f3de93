"""JSON schemas as SQL conditions over parsed values."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

MISSING, UNKNOWN, TYPE = "argument missing", "argument unknown", "argument of wrong type"
VALUE, RANGE, LENGTH, FORM = "argument value not allowed", "argument out of range", "argument of wrong length", "argument of wrong form"
PROBLEMS = [MISSING, UNKNOWN, TYPE, VALUE, RANGE, LENGTH, FORM]  # the first that applies is named
# JSON types and how the types of parsed values are called.
TYPES = {"number": ["BIGINT", "DOUBLE", "DECIMAL"], "string": ["STRING"], "boolean": ["BOOLEAN"], "array": ["ARRAY"],
         "object": ["OBJECT"], "null": ["VOID"]}
SAYS_NOTHING = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$id", "$comment"}
CHECKED = {"type", "enum", "const", "properties", "required", "additionalProperties", "minProperties", "maxProperties", "items", "minItems",
           "maxItems", "uniqueItems", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "pattern",
           "allOf", "anyOf", "oneOf", "not"}


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _any(conditions: Iterator[tuple[str, str]]) -> str:
    return f"coalesce({' OR '.join(c for _, c in conditions) or 'false'}, false)"


def faults(schema: dict | bool, value: str, depth: int = 0, members: str | None = None) -> Iterator[tuple[str, str]]:
    """Problems and the SQL conditions under which ``value``, an SQL expression of type variant, has them.

    ``members`` is the value as a map, if there is one already.  A keyword that can't be checked is an error.
    """
    if isinstance(schema, bool):
        if not schema:
            yield VALUE, "true"
        return
    unsupported = sorted(schema.keys() - CHECKED - SAYS_NOTHING)
    if unsupported:
        raise ValueError(f"unsupported JSON schema keywords: {', '.join(unsupported)}")
    kind = f"coalesce(regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0), 'VOID')"
    if "type" in schema:
        fits = []
        for name in [schema["type"]] if isinstance(schema["type"], str) else schema["type"]:
            if name == "integer":
                fits.append(f"CASE {kind} WHEN 'BIGINT' THEN true WHEN 'DECIMAL' THEN try_cast({value} AS double) % 1 = 0 "
                            f"WHEN 'DOUBLE' THEN try_cast({value} AS double) % 1 = 0 ELSE false END")
            elif name in TYPES:
                fits.append(f"{kind} IN ({', '.join(map(quoted, TYPES[name]))})")
            else:
                raise ValueError(f"unknown JSON type: {name}")
        yield TYPE, f"NOT ({' OR '.join(fits)})"
    for allowed in [schema[k] if k == "enum" else [schema[k]] for k in ("enum", "const") if k in schema]:
        same = ", ".join(f"to_json(parse_json({quoted(json.dumps(a))}))" for a in allowed)
        yield VALUE, f"coalesce(to_json({value}), 'null') NOT IN ({same})" if same else "true"
    for key, sign in (("minimum", "<"), ("maximum", ">"), ("exclusiveMinimum", "<="), ("exclusiveMaximum", ">=")):
        if key in schema:
            bound = f"{Decimal(str(schema[key])):f}BD"
            yield RANGE, (f"CASE {kind} WHEN 'BIGINT' THEN try_cast({value} AS bigint) {sign} {bound} WHEN 'DECIMAL' THEN "
                          f"try_cast({value} AS double) {sign} double({bound}) WHEN 'DOUBLE' THEN try_cast({value} AS double) {sign} double({bound}) END")
    text, array = f"IF({kind} = 'STRING', try_cast({value} AS string), NULL)", f"IF({kind} = 'ARRAY', try_cast({value} AS array<variant>), NULL)"
    members = members or f"IF({kind} = 'OBJECT', try_cast({value} AS map<string,variant>), NULL)"
    sizes = {"Length": f"char_length({text})", "Items": f"array_size({array})", "Properties": f"array_size(map_keys({members}))"}
    for of, size in sizes.items():
        for key, sign in ((f"min{of}", "<"), (f"max{of}", ">")):
            if key in schema:
                yield LENGTH, f"{size} {sign} {int(schema[key])}"
    if "pattern" in schema:
        yield FORM, f"NOT {text} RLIKE {quoted(schema['pattern'])}"
    item, key = f"item{depth}", f"key{depth}"
    for problem, wrong in faults(schema.get("items", True), item, depth + 1):
        yield problem, f"exists({array}, {item} -> {wrong})"
    if schema.get("uniqueItems"):
        yield VALUE, f"array_size(array_distinct(transform({array}, {item} -> coalesce(to_json({item}), 'null')))) < array_size({array})"
    for name in schema.get("required", []):
        yield MISSING, f"NOT map_contains_key({members}, {quoted(name)})"
    known = schema.get("properties", {})
    for name, inner in known.items():
        for problem, wrong in faults(inner, f"try_element_at({members}, {quoted(name)})", depth + 1):
            yield problem, f"(map_contains_key({members}, {quoted(name)}) AND {wrong})"
    other = f"{key} NOT IN ({', '.join(map(quoted, known))})" if known else "true"
    more = schema.get("additionalProperties", True)
    for problem, wrong in [(UNKNOWN, "true")] if more is False else faults(more, f"try_element_at({members}, {key})", depth + 1):
        yield problem, f"exists(map_keys({members}), {key} -> {other} AND {wrong})"
    for inner in schema.get("allOf", []):
        yield from faults(inner, value, depth, members)
    if "anyOf" in schema:
        yield VALUE, "(" + " AND ".join(_any(faults(s, value, depth, members)) for s in schema["anyOf"]) + ")"
    if "oneOf" in schema:
        yield VALUE, "(" + " + ".join(f"int(NOT {_any(faults(s, value, depth, members))})" for s in schema["oneOf"]) + ") <> 1"
    if "not" in schema:
        yield VALUE, f"NOT {_any(faults(schema['not'], value, depth, members))}"


def first_problem(schema: dict, value: str, members: str) -> str:
    """SQL for the first of ``PROBLEMS`` that ``value`` has, or null."""
    found = list(faults(schema, value, 0, members))
    cases = [f"WHEN {' OR '.join(c for p, c in found if p == problem)} THEN {quoted(problem)}" for problem in PROBLEMS if any(p == problem for p, _ in found)]
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)"
