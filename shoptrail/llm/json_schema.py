"""Validate JSON values against JSON Schemas using only built-in Spark functions.

Each schema is flattened into rules keyed by path, which are joined to the values as data. The
size of the validation expression is therefore independent of the number of schemas.
"""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    map_entries,
    map_keys,
    parse_json,
    position,
    regexp_like,
    replace,
    rint,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

type Schema = Mapping[str, Any]

# Supported JSON Schema keywords and the Spark types of their flattened values.
_SUPPORTED_KEYWORDS = {
    "type": "array<string>",
    "enum": "array<string>",
    "required": "array<string>",
    "properties": "array<string>",
    "additionalProperties": "boolean",
    "minimum": "double",
    "maximum": "double",
    "minLength": "int",
    "maxLength": "int",
    "pattern": "string",
    "minItems": "int",
    "maxItems": "int",
}

# Annotation keywords, which are accepted but not validated.
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

RULES_TYPE = f"map<string, struct<{', '.join(f'{k}: {v}' for k, v in _SUPPORTED_KEYWORDS.items())}>>"

# Maps the first character of a serialized JSON value to its type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Path segment for any array element. JSON Pointer escapes "~", so no property name can collide.
_ARRAY_WILDCARD = "/~"


def _flatten_schema(schema: Schema, path: str) -> Iterator[tuple[str, dict[str, Any]]]:
    unsupported = (
        schema.keys() - _SUPPORTED_KEYWORDS.keys() - _ANNOTATION_KEYWORDS - {"items"}
    )
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"Cannot check {sorted(unsupported) or 'additionalProperties'} at '{path}'"
        )
    rule = {
        keyword: schema[keyword] for keyword in _SUPPORTED_KEYWORDS if keyword in schema
    }
    rule["properties"] = list(schema.get("properties", {}))
    if isinstance(rule.get("type"), str):
        rule["type"] = [rule["type"]]
    if "enum" in rule:
        rule["enum"] = [json.dumps(value) for value in rule["enum"]]
    yield path, rule
    for name, subschema in schema.get("properties", {}).items():
        yield from _flatten_schema(
            subschema, f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        )
    if "items" in schema:
        yield from _flatten_schema(schema["items"], path + _ARRAY_WILDCARD)


def compile_rules(schema: Schema) -> dict[str, dict[str, Any]]:
    """Flatten a schema into rules keyed by path. Raise ``ValueError`` on unsupported keywords."""
    return dict(_flatten_schema(schema, ""))


def _member_path(path: Column, name: Column) -> Column:
    escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(path, lit("/"), escaped)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    first_char = substring(coalesce(to_json(value), lit("null")), 1, 1)
    return get(
        lit(["number", *_TYPE_BY_FIRST_CHAR.values()]),
        position(first_char, lit("".join(_TYPE_BY_FIRST_CHAR))),
    )


def _make_node(path: Column, value: Column, rules: Column) -> Column:
    """Build a struct of a value, its path, its JSON type and the rule for that path, if any."""
    rule = try_element_at(rules, path).alias("rule")
    return struct(
        path.alias("path"), value.alias("value"), json_type(value).alias("kind"), rule
    )


def _cast_if_kind(node: Column, kind: str, spark_type: str) -> Column:
    return when(node["kind"] == kind, node["value"].try_cast(spark_type))


def _child_nodes(node: Column, rules: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        return _make_node(
            _member_path(node["path"], entry["key"]), entry["value"], rules
        )

    def make_element_node(value: Column) -> Column:
        return _make_node(concat(node["path"], lit(_ARRAY_WILDCARD)), value, rules)

    return coalesce(
        transform(
            map_entries(_cast_if_kind(node, "object", "map<string, variant>")),
            make_member_node,
        ),
        transform(_cast_if_kind(node, "array", "array<variant>"), make_element_node),
        array(),
    )


def _node_violations(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    kind = node["kind"]
    rule = node["rule"]
    number = _cast_if_kind(node, "number", "double")
    text = _cast_if_kind(node, "string", "string")
    num_items = array_size(_cast_if_kind(node, "array", "array<variant>"))
    member_names = map_keys(_cast_if_kind(node, "object", "map<string, variant>"))
    matching_types = array(
        kind, when(rint(number) == number, "integer").otherwise(kind)
    )
    enum_values = transform(
        rule["enum"], lambda enum_value: to_json(parse_json(enum_value))
    )
    violation_conditions = {
        "type": ~arrays_overlap(rule["type"], matching_types),
        "enum": ~array_contains(enum_values, to_json(value)),
        "minimum": number < rule["minimum"],
        "maximum": number > rule["maximum"],
        "minLength": length(text) < rule["minLength"],
        "maxLength": length(text) > rule["maxLength"],
        "pattern": ~regexp_like(text, rule["pattern"]),
        "minItems": num_items < rule["minItems"],
        "maxItems": num_items > rule["maxItems"],
    }

    def format_violation(keyword: str, violation_path: Column) -> Column:
        return concat(lit(f"{keyword}:"), violation_path)

    def format_member_violations(keyword: str, names: Column) -> Column:
        violations = transform(
            names, lambda name: format_violation(keyword, _member_path(path, name))
        )
        return coalesce(violations, array())

    unexpected_names = when(
        ~rule["additionalProperties"], array_except(member_names, rule["properties"])
    )
    return concat(
        array(
            *(
                when(is_violated, format_violation(keyword, path))
                for keyword, is_violated in violation_conditions.items()
            )
        ),
        format_member_violations(
            "required", array_except(rule["required"], member_names)
        ),
        format_member_violations("additionalProperties", unexpected_names),
    )


def find_violations(value: Column, rules: Column, max_depth: int) -> Column:
    """Return a variant's rule violations as sorted ``keyword:path`` strings, to ``max_depth``."""
    nodes = array(_make_node(lit(""), value, rules))
    violations = []
    for _ in range(max_depth + 1):
        violations.append(flatten(transform(nodes, _node_violations)))
        nodes = flatten(transform(nodes, lambda node: _child_nodes(node, rules)))
    return sort_array(array_distinct(F.filter(concat(*violations), isnotnull)))
