"""Validate JSON values stored as Spark variants against the subset of JSON Schema used by tool definitions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from starmart.functions.sql import array, as_list, comma_separated, literal

# Maps each JSON type to a regex matching the type that Spark infers for such a value.
_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
}

# Maps each bound keyword to (applicable JSON type, SQL template for the bounded quantity, violation operator).
_BOUNDS = {
    "minimum": ("number", "double({})", "<"),
    "maximum": ("number", "double({})", ">"),
    "minLength": ("string", "length(string({}))", "<"),
    "maxLength": ("string", "length(string({}))", ">"),
    "minItems": ("array", "size(CAST({} AS array<variant>))", "<"),
    "maxItems": ("array", "size(CAST({} AS array<variant>))", ">"),
}

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
    *_BOUNDS,
}


def violations(value: str, schema: Mapping, path: str = "$") -> str:
    """Build a SQL expression for an array listing every violation of ``schema`` by the variant ``value``.

    A SQL null, such as a missing property, has no violations. Unsupported keywords raise ``ValueError`` instead of
    passing silently.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"{path}: the keywords {sorted(unsupported)} are not supported"
        )
    return f"concat({comma_separated(['CAST(array() AS array<string>)', *_violation_exprs(value, schema, path)])})"


def _type_condition(value: str, *types: str) -> str:
    pattern = "|".join(_TYPES[name] for name in types)
    return f"schema_of_variant({value}) RLIKE {literal(f'^({pattern})')}"


def _violation_exprs(value: str, schema: Mapping, path: str) -> Iterator[str]:
    def build_check(
        is_violated: str, keyword: str, applies_to: str | None = None
    ) -> str:
        condition = (
            f"if({_type_condition(value, applies_to)}, {is_violated}, false)"
            if applies_to
            else is_violated
        )
        return f"if({condition}, array({literal(f'{path}: {keyword}')}), array())"

    if "type" in schema:
        yield build_check(
            f"NOT {_type_condition(value, *as_list(schema['type']))}", "type"
        )
    if "enum" in schema:
        allowed = array(
            f"to_json(parse_json({literal(json.dumps(choice))}))"
            for choice in schema["enum"]
        )
        yield build_check(f"NOT array_contains({allowed}, to_json({value}))", "enum")
    if "pattern" in schema:
        yield build_check(
            f"NOT string({value}) RLIKE {literal(schema['pattern'])}",
            "pattern",
            "string",
        )
    for keyword, (json_type, expr_template, comparison) in _BOUNDS.items():
        if keyword in schema:
            yield build_check(
                f"{expr_template.format(value)} {comparison} {literal(schema[keyword])}",
                keyword,
                json_type,
            )

    map_expr = f"try_cast({value} AS map<string, variant>)"
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield build_check(
            f"NOT map_contains_key({map_expr}, {literal(name)})", f"requires {name}"
        )
    if (allow_additional := schema.get("additionalProperties", True)) is False:
        extra_keys = (
            f"array_except(map_keys({map_expr}), {array(map(literal, properties))})"
        )
        yield build_check(f"size({extra_keys}) > 0", "extra property")
    elif allow_additional is not True:
        raise ValueError(f"{path}: additionalProperties must be true or false")
    for name, subschema in properties.items():
        yield violations(f"{map_expr}[{literal(name)}]", subschema, f"{path}.{name}")
    if "items" in schema:
        item_violations = violations("item", schema["items"], f"{path}[]")
        all_violations = f"flatten(transform(try_cast({value} AS array<variant>), item -> {item_violations}))"
        yield f"coalesce(array_distinct({all_violations}), array())"
