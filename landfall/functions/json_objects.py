"""Strict, single-pass parsing of the JSON object in a message body.

A body is *valid* if it is well-formed UTF-8 containing exactly one complete JSON object.
`shape` is the Spark schema to parse it with: `MEMBERS` reads a whole object as a map, and
`fields(...)` reads selected keys. Keys are matched exactly, and the last value wins for
duplicate keys.

Values are returned as text: the content of a string, or compact JSON otherwise. To preserve JSON
types, `typed` parsing returns tokens (see `json_tokens`) for values and map keys, at about twice
the cost.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from landfall.functions import json_tokens
from landfall.functions.expressions import bind, built_once

VALUE = StringType()
MEMBERS = MapType(VALUE, VALUE)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomized so that a body cannot spoof the end of the wrapper object it is parsed in.
_SENTINEL_KEY = uuid.uuid4().hex[-12:]


def fields(*value_keys: str, **nested_schemas: DataType) -> StructType:
    """Build a struct schema with a string field per value key, plus the given nested schemas."""
    field_types = {**dict.fromkeys(value_keys, VALUE), **nested_schemas}
    return StructType(
        [StructField(key, data_type) for key, data_type in field_types.items()]
    )


def with_parsed_object(
    df: DataFrame, name: str, shape: DataType, typed: bool = False, body: str = "body"
) -> DataFrame:
    """Parse `body` into column `name`, which is null if the body is invalid. Missing nested
    objects are also null. Deduplicate the keys of `MEMBERS` maps with `distinct_members`.
    """
    attempt, parsed = _build_parse_steps(name, shape, typed, body)
    return df.withColumn(name, attempt).withColumn(name, parsed)


def reparse_typed(shape: DataType, body: str = "body") -> Column:
    """Parse a body into tokens, assuming it is valid and matches the nesting of `shape`."""
    marked_json = json_tokens.mark_quotes(F.col(body).cast("string"))
    return F.from_json(marked_json, _with_marked_keys(shape)).cast(shape)


@built_once
def is_json(body: str = "body") -> Column:
    """Check whether the body is valid UTF-8 containing exactly one JSON value of any type."""
    return bind(_try_parse(body, VALUE, typed=False), _parse_succeeded)


def may_contain_any(json_text: Column, search_terms: Sequence[str]) -> Column:
    """Cheaply pre-filter JSON before parsing: false only if it contains none of `search_terms`.

    Text also passes if it has an escape sequence that could encode part of a search term.
    """
    has_short_escapes = any(
        re.search(r'["\\/\x00-\x1f]', term) for term in search_terms
    )
    return reduce(
        or_,
        map(json_text.contains, [*search_terms, "\\" if has_short_escapes else "\\u"]),
    )


def distinct_members(members: Column) -> Column:
    """Deduplicate map keys, keeping the last value. A plain map lookup would return the first."""
    keys = F.map_keys(members)
    entry_count = F.size(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, entry_count), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < entry_count
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(members)


def elements(token: Column) -> Column:
    """Parse an array token into its element tokens. Return null for any other JSON type."""
    return F.from_json(F.when(token.startswith("["), token), "array<string>")


def parse_by_level(token: Column, shape: DataType, typed: bool = False) -> Column:
    """Parse a token one nesting level at a time, with null where an expected object is missing."""
    if shape == VALUE:
        return token if typed else json_tokens.text(token)
    # Non-objects become the empty string, which parses to null.
    token = F.regexp_extract(token, r"(?s)\A\{.*", 0)
    if not _is_nested(shape):
        if typed:
            return F.from_json(token, _with_marked_keys(shape)).cast(shape)
        return F.from_json(json_tokens.text(token), shape)

    def parse_children(parent: Column) -> Column:
        children = [
            parse_by_level(parent[f.name], f.dataType, typed).alias(f.name)
            for f in shape
        ]
        return F.when(parent.isNotNull(), F.struct(*children))

    flat_schema = fields(*shape.names)
    return bind(
        F.from_json(token, _with_marked_keys(flat_schema)).cast(flat_schema),
        parse_children,
    )


@built_once
def _build_parse_steps(
    name: str, shape: DataType, typed: bool, body: str
) -> tuple[Column, Column]:
    parsed = _get_parsed_value(F.col(name)).cast(shape)
    if _is_nested(shape):
        # The single pass also fails on valid JSON without the expected nesting, so add a fallback.
        root_token = bind(_try_parse(body, VALUE, typed=True), _get_parsed_value)
        parsed = F.coalesce(parsed, parse_by_level(root_token, shape, typed))
    return _try_parse(body, shape, typed), parsed


def _try_parse(body: str, shape: DataType, typed: bool) -> Column:
    """Parse the body inside a wrapper object, since `from_json` alone ignores trailing content."""
    json_text = F.col(body).cast("string")
    valid_text = F.try_validate_utf8(
        json_tokens.mark_quotes(json_text) if typed else json_text
    )
    wrapped = F.concat(
        F.lit('{"frame":{"value":'), valid_text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    wrapper_schema = MapType(VALUE, _with_marked_keys(shape) if typed else shape)
    return F.from_json(
        wrapped, fields("fault", frame=wrapper_schema), _STRICT_JSON_OPTIONS
    )


def _parse_succeeded(attempt: Column) -> Column:
    is_wrapper_intact = F.map_keys(attempt["frame"]).eqNullSafe(
        F.lit(["value", _SENTINEL_KEY])
    )
    return attempt["fault"].isNull() & is_wrapper_intact


def _get_parsed_value(attempt: Column) -> Column:
    return F.when(_parse_succeeded(attempt), attempt["frame"]["value"])


def _is_nested(shape: DataType) -> bool:
    return isinstance(shape, StructType) and any(f.dataType != VALUE for f in shape)


def _with_marked_keys(shape: DataType) -> DataType:
    if not isinstance(shape, StructType):
        return shape
    return fields(
        **{json_tokens.of_string(f.name): _with_marked_keys(f.dataType) for f in shape}
    )
