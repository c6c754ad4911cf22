"""Test both jobs on edge-case values that the JVM formats incorrectly by default."""

from itertools import product

from landfall.operators.changes import apply_changes, read_changes, route_envelopes
from landfall.operators.events import flatten
from landfall.plans.feeds import Feeds
from tests.building import ORDERS, SHOPS, captures, order, make_shop_change
from tests.comparing import assert_rows_equal, rows_of

EXPECTED_DOUBLE_STRINGS = {
    "2e23": "2.0E23",
    "-2.82879384806159e17": "-2.82879384806159E17",
    "1.2345678901234567e-5": "1.2345678901234568E-5",
    '"1.9999999999999998E23"': "1.9999999999999998E23",
    '[2e23, "\\" 1.9999999999999998E23"]': '[2.0E23,"\\" 1.9999999999999998E23"]',
    '{"😀": ["𠮷", "\\ud83d\\ude00"]}': '{"😀":["𠮷","😀"]}',
    '["\\\\uD83D\\\\uDE00", "\\\\😀"]': '["\\\\uD83D\\\\uDE00","\\\\😀"]',
    '"[\\"\\\\uD83D\\\\uDE00\\"]"': '["\\uD83D\\uDE00"]',
}


def test_cdc_values_use_exact_formatting(spark):
    bodies = [
        make_shop_change("INSERT", None, "?").replace('"?"', f'0, "NAME": {value}')
        for value in EXPECTED_DOUBLE_STRINGS
    ]
    images_df = apply_changes(captures(spark, bodies), Feeds([SHOPS]))
    assert_rows_equal(
        images_df.select("cells"),
        [([None, text],) for text in EXPECTED_DOUBLE_STRINGS.values()],
    )


def test_routing_does_not_depend_on_exact_formatting(spark):
    template = order("UPDATE", 1, "?", "!")
    feeds = Feeds([ORDERS])
    date_pairs = product([*EXPECTED_DOUBLE_STRINGS, '"2.0E23"', '"plain"'], repeat=2)
    captures_df = captures(
        spark,
        [template.replace('"?"', new).replace('"!"', old) for new, old in date_pairs],
    )
    exact_df, inexact_df = (
        route_envelopes(read_changes(captures_df, exact=exact), feeds).selectExpr(
            "string(body)", "reason", "moved"
        )
        for exact in (True, False)
    )
    assert inexact_df.filter("NOT moved").count() == len(EXPECTED_DOUBLE_STRINGS) + 2
    assert_rows_equal(inexact_df, rows_of(exact_df))


def test_web_columns_use_exact_formatting(spark):
    flattened_df = flatten(
        captures(
            spark, [f'{{"a": {value}, "b": 0}}' for value in EXPECTED_DOUBLE_STRINGS]
        ),
        "ab",
    )
    assert_rows_equal(
        flattened_df.drop("fullmsg"),
        [(text, "NV") for text in EXPECTED_DOUBLE_STRINGS.values()],
    )
