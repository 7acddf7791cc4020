"""JSON Schema validation compiled into column expressions on Spark's variant type."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

SUPPORTED_KEYWORDS = frozenset(
    """type enum minimum maximum minLength maxLength pattern minItems maxItems items required
    properties additionalProperties""".split()
)
_ANNOTATION_KEYWORDS = frozenset(
    "$schema default description examples format title".split()
)

# Maps each JSON type to a regex matching the prefix of its Spark variant type name.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "(BIGINT|DECIMAL|DOUBLE)",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's violations as an array of ``path: keyword`` strings, empty for SQL null.

    Validation keywords outside ``SUPPORTED_KEYWORDS`` raise ``ValueError``, so no constraint is
    silently ignored.
    """
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"{path}: can't check {sorted(unsupported)}")
    messages = (
        when(is_violated, f"{path}{label}")
        for label, is_violated in _keyword_checks(value, schema)
    )
    violations = [array_compact(array(*messages).cast("array<string>"))]
    properties = try_variant_get(value, "$", "map<string, variant>")
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_schema_violations(
                try_element_at(properties, lit(name)), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        violations.append(_element_violations(items, schema["items"], f"{path}[]"))
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        violations.append(
            _element_violations(
                map_values(_additional_properties(properties, schema)),
                additional_schema,
                f"{path}.*",
            )
        )
    return when(value.isNotNull(), concat(*violations)).otherwise(array())


def _element_violations(values: Column, schema: Mapping, path: str) -> Column:
    violations = flatten(
        transform(values, lambda value: find_schema_violations(value, schema, path))
    )
    return coalesce(array_distinct(violations), array())


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield each constraint's label and violation condition, which is null for inapplicable types."""
    number = when(_has_type(value, "number"), try_variant_get(value, "$", "double"))
    text = when(_has_type(value, "string"), try_variant_get(value, "$", "string"))
    items = try_variant_get(value, "$", "array<variant>")
    properties = try_variant_get(value, "$", "map<string, variant>")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~reduce(or_, (_has_type(value, name) for name in allowed_types))
    if "enum" in schema:
        choices = (
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        )
        yield ": enum", ~to_json(value).isin(*choices)
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    range_checks = (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(items)),
    )
    for min_keyword, max_keyword, actual in range_checks:
        if min_keyword in schema:
            yield f": {min_keyword}", actual < schema[min_keyword]
        if max_keyword in schema:
            yield f": {max_keyword}", actual > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(properties, name)
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", size(
            _additional_properties(properties, schema)
        ) > 0


def _additional_properties(properties: Column, schema: Mapping) -> Column:
    return map_filter(
        properties, lambda name, _: ~name.isin(*schema.get("properties", ()))
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (
            try_variant_get(value, "$", "double") % 1 == 0
        )
    return schema_of_variant(value).rlike(f"^{_TYPE_NAMES[json_type]}")
