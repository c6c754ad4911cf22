"""Tests for the web event load: flattening, appending by column name, and type inference."""

import json

import pytest

from landfall.errors import ColumnMismatch, RejectedRows
from landfall.operators.events import flatten
from landfall.sinks.quarantine import WEB_QUARANTINE
from landfall.web.load import (
    EVENT_TABLE,
    EventLoader,
    EventLoadReport,
    backfill_columns,
)
from landfall.web.queries import web_inferred_load
from tests.building import (
    captures,
    get_sorted_column_values,
    with_read_counter,
    list_table_names,
)
from tests.comparing import assert_rows_equal, run_reference_sql, rows_of


def events(spark, *payloads):
    return captures(spark, [json.dumps(payload) for payload in payloads])


def test_flatten_matches_keys_literally_and_fills_only_missing_or_falsy_values(spark):
    falsy_literals = ("null", '""', "0", "-0.00", "0e5", "[ ]", "{}")
    expected_by_body = {
        **{f'{{"a.b": {literal}}}': "NV" for literal in falsy_literals},
        **{f'{{"a.b": "{text}"}}': text for text in ("0", "false", "[]", " ", "null")},
        '{"a.b": false, "other": "false"}': "NV",
        '{"a.b": "first", "a.b": 0}': "NV",
        '{"a": {"b": 1}, "A.B": 2, "a_b": 3}': "NV",
        '{"a.b": [0, {"x": null}]}': '[0,{"x":null}]',
        '{"a.b": true, "fullmsg": "not the message"}': "true",
    }
    flattened_df = flatten(captures(spark, list(expected_by_body)), ["a.b", "fullmsg"])
    assert flattened_df.columns == ["a_b", "fullmsg"]
    assert_rows_equal(
        flattened_df, [(value, body) for body, value in expected_by_body.items()]
    )


def test_empty_slice_creates_no_table(spark, warehouse):
    assert EventLoader(warehouse).load(events(spark)).is_empty
    assert not warehouse.exists(EVENT_TABLE)


def test_strict_mode_fails_before_writing_and_tolerant_mode_quarantines(
    spark, warehouse
):
    # Synthetic message bodies, deliberately malformed.
    reason_by_body = {
        None: "null_body",
        b"\xff": "bad_encoding",
        b"{": "bad_json",
        b"[]": "not_object",
    }
    captures_df = captures(spark, ["{}", *reason_by_body])
    with pytest.raises(RejectedRows, match="4 of 5"):
        EventLoader(warehouse).load(captures_df)
    assert not warehouse.exists(EVENT_TABLE) and not warehouse.exists(WEB_QUARANTINE)
    assert EventLoader(warehouse, strict=False).load(captures_df) == EventLoadReport(
        1, 4
    )
    assert_rows_equal(
        warehouse.read(WEB_QUARANTINE).select("body", "reason"),
        list(reason_by_body.items()),
    )


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    events_df = events(spark, {"a": 1, "b": 2, "c": 3})
    for keys in (["a", "b"], ["b", "a"]):
        EventLoader(warehouse, json_keys=keys).load(events_df)
    for keys in (["a", "b", "c"], ["a"]):
        with pytest.raises(ColumnMismatch):
            EventLoader(warehouse, json_keys=keys).load(events_df)
    assert_rows_equal(warehouse.read(EVENT_TABLE).drop("fullmsg"), [("1", "2")] * 2)


def test_backfill_handles_any_column_name_and_rejects_duplicate_columns(
    spark, warehouse
):
    EventLoader(warehouse, json_keys=["body", "texts"]).load(
        events(spark, {"body": 1, "x.y": 2})
    )
    backfill_columns(warehouse, EVENT_TABLE, ["x.y", "event"])
    assert_rows_equal(
        warehouse.read(EVENT_TABLE).drop("fullmsg"), [("1", "NV", "2", "NV")]
    )
    with pytest.raises(ColumnMismatch):
        backfill_columns(warehouse, EVENT_TABLE, ["x-y"])


def test_inferred_types_are_preserved_and_widened_for_later_slices(spark, warehouse):
    loader = EventLoader(warehouse, json_keys="nbaos", infer_types=True)
    loader.load(events(spark, {"n": 1, "b": True, "a": [1], "o": {"x": 1}, "s": 0}))
    assert loader.read().dtypes[:5] == [
        ("n", "bigint"),
        ("b", "boolean"),
        ("a", "array<bigint>"),
        ("o", "struct<x:bigint>"),
        ("s", "string"),
    ]
    loader.load(
        events(spark, {"n": 1.5, "b": "no", "a": [2.5], "o": {"y": "z"}, "s": [7]})
    )
    assert_rows_equal(
        loader.read().drop("fullmsg"),
        [(1.0, "true", [1.0], (1, None), None), (1.5, "no", [2.5], (None, "z"), [7])],
    )
    assert list_table_names(warehouse) == [EVENT_TABLE]


@pytest.mark.parametrize("slices", [1, 2])
def test_column_falls_back_to_string_when_cast_is_lossy(spark, warehouse, slices):
    large_int = 9007199254740993
    payloads = [
        {
            "n": large_int,
            "a": [large_int],
            "o": {"id": 1},
            "k": {"Id^": 1e-9, 'é"A': "B"},
        },
        {"n": 0.5, "a": [0.5], "o": {"ID": 2}, "k": {"Id^": 2}},
    ]
    loader = EventLoader(warehouse, json_keys="naok", infer_types=True)
    for slice_index in range(slices):
        loader.load(events(spark, *payloads[slice_index::slices]))
    assert loader.read().schema["k"].dataType.names == ["Id^", 'é"A']
    assert_rows_equal(
        loader.read().drop("fullmsg"),
        [
            (f"{large_int}", f"[{large_int}]", '{"id":1}', (1e-9, "B")),
            ("0.5", "[0.5]", '{"ID":2}', (2, None)),
        ],
    )


def test_column_widened_to_string_is_rebuilt_from_raw_messages(spark, warehouse):
    loader = EventLoader(warehouse, json_keys="n", infer_types=True)
    for values in ([1, 2.5], ["x"]):
        loader.load(events(spark, *({"n": value} for value in values)))
    assert get_sorted_column_values(loader.read(), "n") == ["1", "2.5", "x"]


def test_typed_load_reads_slice_once(spark, warehouse):
    captures_df, read_counter = with_read_counter(
        captures(spark, ['{"o": {"x": 1}}', "{"])
    )
    loader = EventLoader(warehouse, json_keys="o", infer_types=True, strict=False)
    assert loader.load(captures_df) == EventLoadReport(1, 1) and read_counter.value == 2


def test_rejected_slice_does_not_widen_column_types(spark, warehouse):
    EventLoader(warehouse, json_keys="n", infer_types=True).load(
        events(spark, {"n": 1})
    )
    with pytest.raises(ColumnMismatch):
        EventLoader(warehouse, json_keys="nx", infer_types=True).load(
            events(spark, {"n": "one"})
        )
    assert get_sorted_column_values(warehouse.read(EVENT_TABLE), "n") == [1]


def test_missing_values_are_null_in_typed_column_and_filled_after_widening_to_string(
    spark, warehouse
):
    loader = EventLoader(warehouse, json_keys=["n"], infer_types=True)
    loader.load(events(spark, {"n": 5}, {}))
    loader.load(events(spark, {"n": None}))
    assert get_sorted_column_values(loader.read(), "n") == [None, None, 5]
    loader.load(events(spark, {"n": "six"}))
    assert get_sorted_column_values(loader.read(), "n") == ["5", "NV", "NV", "six"]


def test_inferred_load_matches_string_load_values(spark, data_root):
    data_dir = data_root / "sf0.01"
    typed_df = web_inferred_load(spark, str(data_dir))
    expected_types = {
        "dom_viewport_height": "double",
        "suffix_id": "bigint",
        "logged_in_state": "boolean",
    }
    assert expected_types.items() <= set(typed_df.dtypes)
    casts = ", ".join(
        f"try_cast({name} AS {data_type})" for name, data_type in typed_df.dtypes
    )
    expected = run_reference_sql(
        data_dir, "web_default_fill", f"SELECT {casts} FROM result"
    )
    assert_rows_equal(typed_df, rows_of(expected))
