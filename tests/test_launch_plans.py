"""Tests for slices, feeds and web column lists, individually in Python and as Spark DataFrames."""

import json
import random
from itertools import product

import pytest

from landfall.changes.feed_files import describe_feeds, validate_feed_files
from landfall.changes.queries import feed_config_validate
from landfall.dataset import Dataset
from landfall.errors import ColumnMismatch, InvalidFeeds, InvalidLaunch
from landfall.plans.feeds import AUDIT_COLUMNS, Feed, Feeds, read_feed_files
from landfall.plans.slices import Hub, TimeSlice, resolve_requests, coalesce_slices
from landfall.plans.web_columns import (
    STANDARD_KEYS,
    column_name,
    keys_by_column,
    resolve_column_names,
)
from tests.building import ORDERS, SHOPS, build_feed_config_json, make_df
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("depth", "pattern"),
    [
        ("hour", "ns/hub/*/2024/01/05/07/*/*"),
        ("day", "ns/hub/*/2024/01/05/*/*/*"),
        ("month", "ns/hub/*/2024/01/*/*/*/*"),
        ("year", "ns/hub/*/2024/*/*/*/*/*"),
    ],
)
def test_slice_pattern(depth, pattern):
    assert Hub("ns", "hub").files(TimeSlice.parse("2024-1-5 7:59:0", depth)) == pattern


@pytest.mark.parametrize(
    ("first", "last", "depth", "folders"),
    [
        ("2023-12-31 23", "2024-01-01 00", "hour", ["2023/12/31/23", "2024/01/01/00"]),
        (
            "2024-02-28 09",
            "2024-03-01 00",
            "day",
            ["2024/02/28", "2024/02/29", "2024/03/01"],
        ),
        ("2023-01-31 00", "2023-03-01 00", "month", ["2023/01", "2023/02", "2023/03"]),
        ("2023-06-01 00", "2025-01-01 00", "year", ["2023", "2024", "2025"]),
    ],
)
def test_slice_range(first, last, depth, folders):
    first, last = f"{first}:00:00", f"{last}:00:00"
    assert [
        time_slice.folder for time_slice in TimeSlice.parse_range(first, last, depth)
    ] == folders
    with pytest.raises(InvalidLaunch, match="lies before"):
        TimeSlice.parse_range(last, first, depth)


def test_spark_request_validation_matches_python(spark):
    timestamps = [
        *(
            "2024-01-31 10:00:00",
            "2024-1-3 1:2:3",
            "0999-12-31 23:59:59",
            "2024-02-30 00:00:00",
        ),
        *(
            "2024-01-31 24:00:00",
            "2024-01-31 10:00:60",
            "0000-01-01 00:00:00",
            "2024-01-31",
            None,
        ),
        *(
            "2024-01-31 10:00:00\n",
            "2024-01-31  10:00:00",
            "24-01-31 10:00:00",
            "２024-1-1 0:0:0",
        ),
    ]
    cases = list(
        enumerate(product(timestamps, ["hour", "year", "Day", None], ["Ns", "", None]))
    )

    def resolve_in_python(text, depth, namespace):
        try:
            time_slice = TimeSlice.parse(text, depth)
            return None, Hub(namespace, "Hub").lower().files(time_slice)
        except InvalidLaunch as error:
            return error.code, None

    requests_df = make_df(
        spark,
        [(request_id, "cdc", *case, "Hub") for request_id, case in cases],
        "request_id bigint, job_name string, slice_text string, slice_depth string, "
        "hub_namespace string, hub_entity string",
    )
    assert_rows_equal(
        resolve_requests(requests_df).select("request_id", "error", "path_pattern"),
        [(request_id, *resolve_in_python(*case)) for request_id, case in cases],
    )


def test_uses_first_file_and_first_feed_per_source_table(spark, tmp_path):
    shadowed_feed = Feed("SHOP.ORDERS", "other_image", ("ID",))
    (tmp_path / "a.json").write_text(
        build_feed_config_json(ORDERS, SHOPS, shadowed_feed)
    )
    (tmp_path / "b.json").write_text("not even JSON")
    assert list(Feeds.read(spark, str(tmp_path))) == [ORDERS, SHOPS]
    assert_rows_equal(
        describe_feeds(read_feed_files(spark, str(tmp_path))).drop(
            "file_name", "target_table"
        ),
        [
            (0, "shop.orders", ORDERS.columns + AUDIT_COLUMNS, "DUE", True),
            (1, "shop.shops", SHOPS.columns + AUDIT_COLUMNS, None, True),
            (2, "shop.orders", ("ID", *AUDIT_COLUMNS), None, False),
        ],
    )


def test_large_feed_file_is_parsed_and_lookup_finds_every_feed(spark):
    feed_list = [Feed(f"shop.tablé{i}", f"image_{i}", ("ID",)) for i in range(500)]
    feeds = Feeds.parse(build_feed_config_json(*feed_list) + " " * 17_000_000)
    expected = [(feed.source_table, feed.target_table) for feed in feed_list]
    expected += [("x", None), (None, None)]
    tables_df = make_df(spark, expected, "source_table string, unused string")
    target_col = feeds.lookup(lambda feed: feed.target_table, "string")
    assert_rows_equal(tables_df.select("source_table", target_col), expected)


def test_coalesces_complete_days_and_months_into_single_slices():
    hours = TimeSlice.parse_range("2024-01-30 23:00:00", "2024-03-01 00:00:00", "hour")
    folders = [time_slice.folder for time_slice in coalesce_slices(hours)]
    assert folders == ["2024/01/30/23", "2024/01/31", "2024/02", "2024/03/01/00"]


def get_validation_errors(text: str) -> list[tuple[int, str]]:
    try:
        Feeds.parse(text)
    except InvalidFeeds as error:
        return error.faults
    return []


@pytest.mark.parametrize(
    ("replaced", "problems"),
    [
        ({}, []),
        (
            {"sourceTableName": "", "targetSourceImageTable": 5},
            ["no_source", "no_target"],
        ),
        ({"isBusinessDateUpdatePossible": "false"}, ["bad_flag"]),
        ({"isBusinessDateUpdatePossible": 1}, ["bad_flag"]),
        (
            {"schema": [{"columnName": "ID", "isBusinessDate": "true"}]},
            ["no_business_date"],
        ),
        ({"schema": []}, ["no_business_date", "bad_columns"]),
        (
            {"schema": [{"columnName": "ISDELETED", "isBusinessDate": True}]},
            ["repeated_column"],
        ),
    ],
)
def test_feed_validation_errors(replaced, problems):
    config = json.loads(build_feed_config_json(ORDERS))
    config["feedList"][0]["feed"].update(replaced)
    assert get_validation_errors(json.dumps(config)) == [
        (0, problem) for problem in problems
    ]


def test_spark_feed_file_validation_matches_python(spark):
    rng = random.Random(1)

    def corrupt(value):
        if rng.random() < 0.08:
            return rng.choice(
                [None, "", "id", "true", 1, True, False, [], {}, "{}", [None]]
            )
        if isinstance(value, dict):
            return {
                key: corrupt(child)
                for key, child in value.items()
                if rng.random() > 0.03
            }
        return [corrupt(child) for child in value] if isinstance(value, list) else value

    valid_json = build_feed_config_json(ORDERS, SHOPS)
    texts = [json.dumps(corrupt(json.loads(valid_json))) for _ in range(300)]
    texts += [
        "",
        "null",
        valid_json,
        valid_json[:-1],
        valid_json + "x",
        '{"feedList": [NaN]}',
        '{"feedList": []}',
    ]
    files = [(str(i), text) for i, text in enumerate(texts)]
    assert_rows_equal(
        validate_feed_files(
            make_df(spark, files, "file_name string, file_text string")
        ),
        [
            (name, *error)
            for name, text in files
            for error in get_validation_errors(text)
        ],
    )


def test_validates_dataset_feed_files(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    files = Dataset(spark, data_dir).table("feed_files").collect()
    expected = [
        (name, *error) for name, text in files for error in get_validation_errors(text)
    ]
    assert expected
    assert_rows_equal(feed_config_validate(spark, data_dir), expected)


def test_normalizes_column_names(spark):
    expected_names = {
        "meta.format-detection": "meta_format_detection",
        "  _cmp.source ": "cmp_source",
        "__trace id": "_trace_id",
        "_ a": "_a",
        "größe😀": "gr__e_",
        "\ta \n": "_a__",
        " ": "",
    }
    assert {key: column_name(key) for key in expected_names} == expected_names
    entries = [(i, "list", key) for i, key in enumerate(expected_names)]
    resolved_df = resolve_column_names(
        make_df(spark, entries, "entry_id int, list_name string, json_key string")
    )
    assert_rows_equal(
        resolved_df.select("json_key", "column_name"), list(expected_names.items())
    )


def test_name_collision_keeps_last_key_and_reserves_raw_message_column():
    assert keys_by_column(["a-b", "c", "a.b", "fullmsg", "c"]) == {
        "a_b": "a.b",
        "c": "c",
    }


@pytest.mark.parametrize("keys", [["page", "Page"], ["a.b", "A-B"], ["FullMsg"]])
def test_rejects_keys_whose_column_names_differ_only_in_case(keys):
    with pytest.raises(ColumnMismatch, match="only in case"):
        keys_by_column(keys)


def test_standard_keys_match_dataset_standard_list(spark, data_root):
    entries = Dataset(spark, str(data_root / "sf0.001")).key_list("standard").collect()
    assert (
        tuple(dict.fromkeys(entry.json_key for entry in sorted(entries)))
        == STANDARD_KEYS
    )
