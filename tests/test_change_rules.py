"""Tests for transforming each type of CDC message into target rows."""

import json

from landfall.changes.queries import cdc_envelope
from landfall.functions.cells import NOT_IN_SOURCE
from landfall.operators.changes import (
    apply_changes,
    open_envelopes,
    route_envelopes,
    to_table_layout,
)
from landfall.plans.feeds import Feed, Feeds
from tests.building import ORDERS, SHOPS, make_capture, captures, make_change, order
from tests.comparing import (
    assert_rows_equal,
    parametrize_datasets,
    run_reference_sql,
    rows_of,
)

FEEDS = Feeds([ORDERS, SHOPS])


def test_each_operation_produces_expected_rows(spark):
    bodies = [
        order("INSERT", 1),
        order("REFRESH", 2),
        order("MERGE", 3),
        order("delete", 4),
        make_change("shop.orders", "DELETE", {"ID": 5}, before={"ID": "not used"}),
        order("UPDATE", 6),
        order("UPDATE", 7, due="2024-02-02", was_due="2024-01-01"),
        make_change("shop.shops", "UPDATE", {"ID": 8, "NAME": None}),
        make_change("shop.orders ", "INSERT", {"ID": "has no feed"}),
    ]
    assert_rows_equal(
        apply_changes(captures(spark, bodies), FEEDS).select("cells", "isDeleted"),
        [
            *(([str(key), "NEW", "2024-01-01"], "false") for key in (1, 2, 3, 4, 6)),
            (["5", NOT_IN_SOURCE, NOT_IN_SOURCE], "true"),
            (["7", "NEW", "2024-02-02"], "false"),
            (["7", "OLD", "2024-01-01"], "true"),
            (["8", None], "false"),
        ],
    )


def test_business_date_change_emits_two_rows_with_same_audit_values(spark):
    body = order(
        "UPDATE", 1, "b", "a", changeSequence="09", timestamp="", transactionId=12
    )
    captures_df = captures(
        spark, [make_capture(body, "2024-02-01 15:08:56", sequence_number=5)]
    )
    audit_values = ("5", "500", "2/1/2024 3:08:56 PM", "UPDATE", "09", "", None, "12")
    assert_rows_equal(
        to_table_layout(apply_changes(captures_df, FEEDS), ORDERS.columns),
        [
            ("1", "NEW", "b", "false", *audit_values),
            ("1", "OLD", "a", "true", *audit_values),
        ],
    )


def test_business_dates_compare_as_json_values(spark):
    date_change_cases = {
        ("1", "1.0"): False,
        ("1e2", "100"): False,
        ("0.0", "-0.0"): False,
        ("null", "null"): False,
        ('"1"', '"1"'): False,
        ('{"a": 1, "b": 2}', '{"b": 2.0, "a": 1}'): False,
        ('"x", "DUE": 1', "1"): False,
        ('"1"', "1"): True,
        ('"1"', '"1.0"'): True,
        ('"true"', "true"): True,
        ('"[]"', "[]"): True,
        ('"null"', "null"): True,
        ('"a"', '"A"'): True,
        ("true", "1"): True,
        ("9007199254740993", "9007199254740992"): True,
    }
    template = order("UPDATE", 1, due="<new>", was_due="<old>")
    expected_by_body = {
        template.replace('"<new>"', new).replace('"<old>"', old).encode(): date_changed
        for (new, old), date_changed in date_change_cases.items()
    }
    routed_df = route_envelopes(
        open_envelopes(captures(spark, list(expected_by_body))), FEEDS
    )
    assert_rows_equal(routed_df.select("body", "moved"), list(expected_by_body.items()))


def test_reject_reasons(spark):
    # Synthetic message bodies, deliberately malformed for this test.
    expected_reasons = {
        order("INSERT", 1).encode().replace(b"NEW", b"\xff"): "bad_encoding",
        None: "no_table",
        order("INSERT", 1)[:-1].encode(): "no_table",
        make_change(None, "INSERT", {}).encode(): "no_table",
        make_change("unknown.table", None, {}).encode(): "no_operation",
        make_change("shop.orders", "UPDATE", {"DUE": 1}).encode(): "no_before_image",
        make_change(
            "shop.orders", "UPDATE", {"DUE": 1}, '{"DUE": 1}'
        ).encode(): "no_before_image",
        make_change(
            "shop.orders", "UPDATE", {"due": 1}, {"DUE": 1}
        ).encode(): "no_business_date",
        make_change(
            "shop.orders", "UPDATE", {"DUE": 1}, {}
        ).encode(): "no_business_date",
        make_change(
            "shop.orders", "UPDATE", {"DUE": None}, {"DUE": None}
        ).encode(): None,
        make_change("shop.orders", "update", {}).encode(): None,
        make_change("unknown.table", "UPDATE", {}).encode(): None,
    }
    routed_df = route_envelopes(
        open_envelopes(captures(spark, list(expected_reasons))), FEEDS
    )
    assert_rows_equal(
        routed_df.select("body", "reason"), list(expected_reasons.items())
    )


def test_handles_feeds_with_different_column_counts(spark):
    wide_feed = Feed("shop.stock", "stock_image", tuple(f"C{i}" for i in range(300)))
    bodies = [
        make_change("shop.stock", "INSERT", {"C0": None, "C299": 1.5}),
        order("INSERT", 1),
    ]
    assert_rows_equal(
        apply_changes(captures(spark, bodies), Feeds([wide_feed, ORDERS])).select(
            "cells"
        ),
        [([None, *[NOT_IN_SOURCE] * 298, "1.5"],), (["1", "NEW", "2024-01-01"],)],
    )


def test_table_and_column_names_allow_special_characters(spark):
    feed = Feed('ÉTÉ~"x"/\\', "odd_image", ("a.b", "`it's`", "{c}"))
    body = make_change(
        'été~"X"/\\', "INSERT", {"a.b": 1, "a": {"b": 2}, "`it's`": [1, {"k": "v"}]}
    )
    result_df = to_table_layout(
        apply_changes(captures(spark, [body]), Feeds([feed])), feed.columns
    )
    assert tuple(result_df.columns[:3]) == feed.columns
    assert [row[:3] for row in rows_of(result_df)] == [
        ("1", '[1,{"k":"v"}]', NOT_IN_SOURCE)
    ]


@parametrize_datasets("sf0.01", "awkward")
def test_envelopes_preserve_json_values_from_bodies(spark, data_dir):
    def normalize_rows(rows):
        def normalize_json(text):
            return text and json.dumps(json.loads(text), sort_keys=True)

        return sorted(
            repr((row[0], normalize_json(row[1]), normalize_json(row[2]), row[3:]))
            for row in rows
        )

    expected = run_reference_sql(
        data_dir,
        "envelope_rows",
        """SELECT schema_table, data_json::TEXT, before_json::TEXT, operation, change_sequence,
                  commit_text, stream_position, transaction_id, sequence_number, byte_offset,
                  enqueued_time_utc FROM result""",
    )
    assert normalize_rows(
        rows_of(cdc_envelope(spark, str(data_dir)))
    ) == normalize_rows(rows_of(expected))
