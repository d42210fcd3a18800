"""Tests for tool schemas: numeric enum matching and rejecting invalid schemas before tasks run."""

import pytest

from subsight.llm.tool_calls import check_schema, parse_json, iter_schema_violations


@pytest.mark.parametrize(
    ("argument", "is_allowed"),
    [
        ("1.0", True),
        ("1", True),
        ("0.5", True),
        ("[2]", True),
        ("true", False),
        ("2", False),
    ],
)
def test_enums_compare_numbers_by_value(argument, is_allowed):
    violations = list(
        iter_schema_violations(parse_json(argument), {"enum": [0.5, 1.0, [2.0]]})
    )
    assert violations == ([] if is_allowed else ["$: enum"])


@pytest.mark.parametrize(
    "faulty",
    [
        {"type": "float"},
        {"type": ["string", None]},
        {"pattern": "("},
        {"minLength": "2"},
    ],
)
def test_rejects_invalid_schema(faulty):
    with pytest.raises(ValueError, match="schema"):
        check_schema({"type": "object", "properties": {"inner": {"items": faulty}}})
