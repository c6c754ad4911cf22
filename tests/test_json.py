"""Tests for the JSON parser, using Python's json module as the reference."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.json_objects import (
    MEMBERS,
    distinct_members,
    fields,
    is_json,
    may_contain_any,
    with_parsed_object,
)
from landfall.operators.events import flatten
from tests.building import captures, make_df
from tests.comparing import assert_rows_equal

strings = st.text(' "\\/u02{}[]:,é\n', max_size=6) | st.sampled_from(
    json_tokens.EMPTY_VALUES
)
numbers = st.integers(-(10**20), 10**20) | st.integers(-9999, 9999).map(
    lambda n: n / 100
)
values = st.recursive(
    st.none() | st.booleans() | numbers | strings,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(strings, children, max_size=2),
    max_leaves=4,
)
members = st.lists(
    st.tuples(st.sampled_from(["a", "A", "a.b"]) | strings, values), max_size=5
)
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def to_escaped_json_string(text: str) -> str:
    return '"' + "".join(f"\\u{ord(character):04x}" for character in text) + '"'


def spell(pairs: list[tuple], escape_strings: bool) -> str:
    """Serialize key-value pairs as a JSON object, preserving duplicate keys.

    If `escape_strings` is set, top-level keys and string values are fully Unicode-escaped.
    """

    def serialize(value) -> str:
        use_escapes = escape_strings and isinstance(value, str)
        return (
            to_escaped_json_string(value)
            if use_escapes
            else json.dumps(value, ensure_ascii=False)
        )

    return (
        "{ "
        + " ,".join(f"{serialize(key)} :\t{serialize(value)}" for key, value in pairs)
        + "}\n"
    )


def to_json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def get_json_type(value) -> str:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


bodies = st.lists(st.builds(spell, members, st.booleans()), min_size=60, max_size=60)


@few_large_examples
@given(bodies)
def test_parsed_values_and_types_match_python(spark, json_strings):
    captures_df = captures(spark, json_strings)
    expected_members = [
        (text.encode(), *member)
        for text in json_strings
        for member in json.loads(text).items()
    ]
    exploded = F.explode(distinct_members(F.col("members")))

    untyped_df = with_parsed_object(captures_df, "members", MEMBERS).select(
        "body", exploded
    )
    assert_rows_equal(
        untyped_df,
        [(body, key, to_json_text(value)) for body, key, value in expected_members],
    )

    typed_df = with_parsed_object(captures_df, "members", MEMBERS, typed=True).select(
        "body", exploded
    )
    key = json_tokens.text(F.col("key"))
    token = F.col("value")
    assert_rows_equal(
        typed_df.select(
            "body", key, json_tokens.text(token), json_tokens.json_type(token)
        ),
        [
            (body, key, to_json_text(value), get_json_type(value))
            for body, key, value in expected_members
        ],
    )


@few_large_examples
@given(bodies)
def test_flatten_fills_only_missing_or_falsy_values(spark, json_strings):
    keys = ["a", "a.b"]
    assert_rows_equal(
        flatten(captures(spark, json_strings), keys, fill="-"),
        [
            (*(to_json_text(json.loads(text).get(key) or "-") for key in keys), text)
            for text in json_strings
        ],
    )


def test_parsing_requires_single_well_formed_object(spark):
    # Synthetic message bodies, deliberately malformed for this test.
    malformed = [
        *(
            None,
            b"",
            b" ",
            b'{"a": "\xe9"}',
            b'{"a": 1',
            b'{"a": 1}}',
            b'{"a": 1} x',
            b"{}{}",
        ),
        *(b"{},{}", b'{"a": 1,}', b"{'a': 1}", b"{a: 1}", b'{"a": NaN}', b'{"a": 01}'),
        *(
            b'{"a": "\t"}',
            b'{"b": "\\x"}',
            b'{"b": [1,]}',
            b'{},"x":1',
            b'{},"end":null}} x',
        ),
        *(b"\xef\xbb\xbf{}", b"{} // note", b'{"a": tru, "b": 1}'),
    ]
    non_objects = [b"null", b"[]", b'[{"a": 1}]', b"7", b'"{}"']
    objects = [
        b"{}",
        b' \r\n{"a": 1, "a": {"b": 2}}\t',
        b'{"fault": 1, "frame": 2, "a": 5}',
    ]
    captures_df = captures(spark, malformed + non_objects + objects)
    expected = [
        (body, body not in malformed, body in objects)
        for body in malformed + non_objects + objects
    ]
    for schema in (MEMBERS, fields(), fields(a=fields("b"))):
        for typed in (False, True):
            parsed_df = with_parsed_object(captures_df, "parsed", schema, typed)
            assert_rows_equal(
                parsed_df.select("body", is_json(), F.isnotnull("parsed")), expected
            )


def test_non_object_value_is_null_when_schema_expects_object(spark):
    cases = {
        '{"a": {"b": 1}, "c": 2}': ("1", "2"),
        '{"a": "{\\"b\\": 1}", "c": 2}': (None, "2"),
        '{"a": [{"b": 1}], "c": "x\\" y"}': (None, 'x" y'),
        '{"a": {"b": 1}, "a": 5, "c": 2}': (None, "2"),
        '{"a": 5, "a": {"b": {"x": " y"}}}': ('{"x":" y"}', None),
    }
    captures_df = captures(spark, list(cases))
    parsed_df = with_parsed_object(captures_df, "p", fields("c", a=fields("b")))
    assert_rows_equal(
        parsed_df.select(captures_df.body.cast("string"), "p.a.b", "p.c"),
        [(body, *expected) for body, expected in cases.items()],
    )


def test_numbers_are_normalized_to_shortest_representation(spark):
    cases = {"1.10": "1.1", "2.00": "2.0", "1e10": "1.0E10", "0.00025": "2.5E-4"}
    cases["9" * 25] = "9" * 25
    captures_df = captures(spark, [f'{{"n": {literal}}}' for literal in cases])
    parsed_df = with_parsed_object(captures_df, "p", fields("n"))
    assert_rows_equal(parsed_df.select("p.n"), [(text,) for text in cases.values()])


def test_prefilter_matches_escaped_strings(spark):
    json_strings = ['"a/b"', '"a\\/b"', to_escaped_json_string("a/b"), '"other"']
    input_df = make_df(spark, [(text,) for text in json_strings], "text string")
    assert_rows_equal(
        input_df.filter(may_contain_any(F.col("text"), ["a/b"])),
        [(text,) for text in json_strings[:3]],
    )
