"""Strict JSON parsing, schema validation and canonical serialization."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each constraint keyword to the type it applies to and its validation predicate.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
    "required": ("object", lambda members, names: set(names) <= members.keys()),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> Any:
    """Parse JSON strictly, converting whole numbers to integers.

    Raises ``ValueError`` on duplicate keys, non-finite numbers, lone surrogates or deep nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object_pairs,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        if _nesting_depth(value) > MAX_DEPTH:
            raise ValueError("nested too deeply")
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords that ``iter_violations`` doesn't support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} not allowed"]
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if type(types) is str else types)
    ):
        yield f"{path} type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if all(
        any(iter_violations(value, subschema))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, is_valid) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from iter_violations(item, schema.get("items", True), f"{path}[{i}]")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional), f"{path}.{name}"
            )


def _parse_object_pairs(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() else number


def _nesting_depth(value: Any) -> int:
    if not isinstance(value, dict | list):
        return 0
    return 1 + max(
        map(_nesting_depth, value.values() if isinstance(value, dict) else value),
        default=0,
    )
