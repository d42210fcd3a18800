"""Executor-side validation, ordering and serialization of a message's tool calls."""

import heapq
import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

# An argument of the form ``{"$result": "<call id>"}`` references another call's result.
RESULT_REFERENCE = "$result"

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint keyword to (applicable type, predicate).
_LIMITS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, required: value.keys() >= set(required)),
}
_KEYWORDS = {*_LIMITS, "type", "enum", "items", "properties", "additionalProperties"}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}

Schema = Mapping[str, Any] | bool


class ToolCall(NamedTuple):
    """A tool call after validation. ``needs`` lists its dependencies' ids in other messages."""

    call_id: str | None
    json: str
    needs: list[str]
    errors: list[str]


def canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_json(text: str) -> Any:
    """Parse strict JSON, reading whole numbers as integers. Raise ``ValueError`` if invalid."""

    def parse_number(literal: str) -> float | int:
        if not math.isfinite(value := float(literal)):
            raise ValueError("not a finite number")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def parse_object(pairs: list[tuple[str, Any]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return obj

    value = json.loads(
        text,
        parse_float=parse_number,
        parse_constant=parse_number,
        object_pairs_hook=parse_object,
    )
    # Reject lone surrogates, which JSON allows but UTF-8 cannot encode.
    canonical_json(value).encode()
    return value


def check_schema(schema: Schema) -> None:
    """Reject keywords, types and constraints that ``iter_schema_violations`` cannot enforce."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    if unknown := set(_allowed_types(schema)) - _JSON_TYPES.keys():
        raise ValueError(
            f"unsupported schema types: {', '.join(sorted(map(str, unknown)))}"
        )
    for keyword, limit in schema.items():
        if keyword.startswith(("min", "max")) and not _matches_json_type(
            limit, "number"
        ):
            raise ValueError(f"the schema's {keyword} is not a number")
    try:
        re.compile(schema.get("pattern", ""))
    except re.error as error:
        raise ValueError(f"the schema's pattern is malformed: {error}") from error
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def iter_schema_violations(
    value: Any, schema: Schema, path: str = "$"
) -> Iterator[str]:
    """Yield the path and failing keyword of each JSON Schema violation in ``value``.

    Result references are accepted in place of any value.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    if not any(
        _matches_json_type(value, json_type) for json_type in _allowed_types(schema)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical_json(value) not in map(
        _to_canonical_argument, schema["enum"]
    ):
        yield f"{path}: enum"
    for keyword, (json_type, is_valid) in _LIMITS.items():
        if (
            keyword in schema
            and _matches_json_type(value, json_type)
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{i}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from iter_schema_violations(
                item, properties.get(name, additional), f"{path}.{name}"
            )


def prepare_calls(
    raw_calls: Sequence[Mapping], tools: Mapping[str, Schema]
) -> list[ToolCall]:
    """Validate a message's tool calls and sort them topologically by result dependencies.

    Input order is otherwise preserved. Calls in or downstream of a cycle come last.
    """
    calls = [_check_call(call, tools) for call in raw_calls]
    index_by_id = {call.call_id: i for i, call in reversed(list(enumerate(calls)))}
    dependencies = [
        {index_by_id[dep] for dep in call.needs if dep in index_by_id} for call in calls
    ]
    ordered = _topological_order(dependencies)
    blocked = sorted(set(range(len(calls))) - set(ordered))
    for i in blocked:
        calls[i].errors.append("dependency_cycle")
    return [
        calls[i]._replace(
            needs=[dep for dep in calls[i].needs if dep not in index_by_id]
        )
        for i in ordered + blocked
    ]


def _topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, breaking ties by lowest index."""
    dependents: list[list[int]] = [[] for _ in dependencies]
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            dependents[predecessor].append(node)
    in_degree = list(map(len, dependencies))
    ready = [node for node, count in enumerate(in_degree) if not count]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for node in dependents[ordered[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return ordered


def _check_call(call: Mapping, tools: Mapping[str, Schema]) -> ToolCall:
    errors = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse_json(call["arguments"] or "{}")
        deps = sorted(set(_iter_references(arguments)))
        violations = list(
            iter_schema_violations(arguments, tools.get(call["name"], True))
        )
    except (ValueError, RecursionError):
        arguments, deps, violations = call["arguments"], [], []
        errors.append("malformed_arguments")
    errors += [f"invalid_arguments {violation}" for violation in violations]
    return ToolCall(
        call["id"], canonical_json({**call, "arguments": arguments}), deps, errors
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[RESULT_REFERENCE]
    elif isinstance(value, dict | list):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(item)


def _is_reference(value: Any) -> bool:
    has_single_key = isinstance(value, dict) and len(value) == 1
    return has_single_key and isinstance(value.get(RESULT_REFERENCE), str)


def _allowed_types(schema: Mapping[str, Any]) -> list[str]:
    json_types = schema.get("type", list(_JSON_TYPES))
    return [json_types] if isinstance(json_types, str) else json_types


def _to_canonical_argument(option: Any) -> str:
    """Serialize a schema value to canonical JSON, normalized like an argument (1.0 becomes 1)."""
    return canonical_json(parse_json(json.dumps(option)))


def _matches_json_type(value: Any, json_type: str) -> bool:
    return type(value) in _JSON_TYPES[json_type]
