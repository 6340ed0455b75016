"""Checking JSON values against a JSON Schema with built-in expressions."""

import json
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
    when,
)

from transferlens.llm.expressions import all_of, any_of

# Keywords that describe a value without constraining it.
ANNOTATION_KEYWORDS = {
    "$comment",
    "$id",
    "$schema",
    "default",
    "deprecated",
    "description",
    "examples",
    "format",
    "title",
}

# How compact JSON of each type begins.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
}

# Keywords that bound a measure of one type of value.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}


def canonical_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Whether the variant ``value`` meets ``schema``.

    Supports type, enum, const, anyOf, allOf, properties, required, additionalProperties, items, pattern
    and the bounds on numbers, lengths and item counts. Any other constraint raises ValueError, since
    ignoring it would pass wrong values.
    """
    if isinstance(schema, bool):
        return lit(schema)
    return all_of(
        _keyword_condition(value, schema, keyword)
        for keyword in schema
        if keyword not in ANNOTATION_KEYWORDS
    )


def _keyword_condition(value: Column, schema: Mapping, keyword: str) -> Column:
    setting = schema[keyword]
    text, items, members = map(
        value.try_cast, ("string", "array<variant>", "map<string, variant>")
    )
    if keyword in BOUND_KEYWORDS:
        kind, compare = BOUND_KEYWORDS[keyword]
        measures = {
            "number": value.try_cast("double"),
            "string": length(text),
            "array": size(items),
        }
        return _check_if_type(value, kind, compare(measures[kind], setting))
    match keyword:
        case "type":
            return any_of(
                _has_type(value, kind)
                for kind in ([setting] if isinstance(setting, str) else setting)
            )
        case "enum":
            return any_of(
                conforms_to_schema(value, {"const": option}) for option in setting
            )
        case "const":
            return to_json(value) == to_json(parse_json(lit(canonical_json(setting))))
        case "anyOf":
            return any_of(conforms_to_schema(value, option) for option in setting)
        case "allOf":
            return all_of(conforms_to_schema(value, option) for option in setting)
        case "pattern":
            return _check_if_type(value, "string", text.rlike(setting))
        case "items":
            return _check_if_type(
                value,
                "array",
                forall(items, lambda item: conforms_to_schema(item, setting)),
            )
        case "required":
            return _check_if_type(
                value,
                "object",
                all_of(map_contains_key(members, name) for name in setting),
            )
        case "properties":
            fitting = (
                members[name].isNull() | conforms_to_schema(members[name], part)
                for name, part in setting.items()
            )
            return _check_if_type(value, "object", all_of(fitting))
        case "additionalProperties":
            others = map_filter(
                members, lambda name, _: ~name.isin(*schema.get("properties", {}))
            )
            return _check_if_type(
                value,
                "object",
                forall(
                    map_values(others), lambda other: conforms_to_schema(other, setting)
                ),
            )
    raise ValueError(f"The JSON Schema keyword {keyword!r} is not supported")


def _has_type(value: Column, kind: str) -> Column:
    if kind == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    if kind not in TYPE_PATTERNS:
        raise ValueError(f"{kind!r} is not a JSON Schema type")
    return to_json(value).rlike(TYPE_PATTERNS[kind])


def _check_if_type(value: Column, kind: str, condition: Column) -> Column:
    return when(_has_type(value, kind), condition).otherwise(True)
