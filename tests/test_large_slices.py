"""A slice contained in one split of a large table is parsed and cached in bounded partitions."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from landfall.changes.audit import audit_targets
from landfall.changes.launches import load_requests
from landfall.changes.load import ChangeLoader, ParsedChanges, create_targets
from landfall.changes.resume import ResumableRun
from landfall.errors import RejectedRows
from landfall.functions.cells import NOT_IN_SOURCE
from landfall.plans.feeds import AUDIT_COLUMNS, Feed, Feeds
from landfall.plans.slices import TimeSlice
from landfall.session import session_settings
from landfall.sinks.ledger import Ledger
from landfall.sinks.warehouse import build_string_schema
from landfall.sources.captures import CaptureTable, repartition_slice
from tests.building import (
    HUB,
    ORDERS,
    SHOPS,
    make_capture,
    captures,
    make_change,
    get_sorted_column_values,
    order,
    make_shop_change,
)
from tests.comparing import assert_rows_equal

FEEDS = Feeds([ORDERS, SHOPS])
BODIES = [
    body
    for key in range(200)
    for body in (order("INSERT", key), make_shop_change("REFRESH", key))
]
ROWS = [make_capture(body, sequence_number=i) for i, body in enumerate(BODIES)]
EXPECTED_KEYS = sorted(map(str, range(200)))
MAX_ROWS = len(ROWS) // 4


@pytest.fixture
def pieces(monkeypatch) -> list[int]:
    """Treat `ROWS` as a large input and record the row count of each slice's cached partitions."""

    def record_partition_sizes(outcomes, *counts):
        if outcomes.is_cached:
            partition_sizes.extend(
                get_sorted_column_values(
                    outcomes.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
        return ParsedChanges(outcomes, *counts)

    partition_sizes = []
    monkeypatch.setattr("landfall.sources.captures.is_small", lambda df: False)
    monkeypatch.setattr("landfall.sources.captures._MOST_SLICE_TASK_BYTES", 16_000)
    monkeypatch.setattr("landfall.changes.load.ParsedChanges", record_partition_sizes)
    return partition_sizes


def create_single_partition_df(spark, *extra_rows):
    return captures(spark, [*ROWS, *extra_rows]).coalesce(1)


def create_loader(warehouse, strict=False):
    create_targets(warehouse, FEEDS)
    return ChangeLoader(FEEDS, warehouse, strict)


def test_load_repartitions_slice(spark, warehouse, pieces):
    report = create_loader(warehouse).load(
        create_single_partition_df(spark, ROWS[0], None)
    )
    assert [write.rows_written for write in report.targets] == [201, 200]
    assert (report.captured_rows, report.rejected_rows) == (402, 1)
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == [
        "0",
        *EXPECTED_KEYS,
    ]
    assert max(pieces) <= MAX_ROWS


def test_balanced_or_empty_slice_is_not_shuffled(spark, pieces):
    for df in (
        create_single_partition_df(spark).repartition(40),
        create_single_partition_df(spark).filter("body IS NULL"),
    ):
        assert repartition_slice(df) is df


def test_resumed_run_repartitions_slice(spark, warehouse, pieces, tmp_path):
    source = CaptureTable(create_single_partition_df(spark))
    ledger = Ledger(spark, str(tmp_path))
    run = ResumableRun(create_loader(warehouse), source, HUB, ledger)
    days = [TimeSlice.parse("2024-01-31 00:00:00", "day")]
    assert not run.run(days, may_write=lambda day, table: table == "order_image")
    assert run.run(days)
    assert [
        get_sorted_column_values(warehouse.read(target), "ID")
        for target in FEEDS.targets
    ] == [EXPECTED_KEYS, EXPECTED_KEYS]
    assert max(pieces) <= MAX_ROWS


def test_rejected_row_in_one_partition_fails_whole_slice_in_strict_mode(
    spark, warehouse, pieces
):
    loader = create_loader(warehouse, strict=True)
    slices = loader.parse_each(
        [create_single_partition_df(spark, None), create_single_partition_df(spark)]
    )
    with pytest.raises(RejectedRows):
        loader.write(next(slices))
    assert all(warehouse.read(target).isEmpty() for target in FEEDS.targets)
    assert [len(loader.write(parsed).written) for parsed in slices] == [2]
    assert max(pieces) <= MAX_ROWS


def requests(*depths: str) -> list[Row]:
    hub = {"hub_namespace": HUB.namespace, "hub_entity": HUB.entity}
    return [
        Row(request_id=i, slice_text="2024-01-31 10:00:00", slice_depth=depth, **hub)
        for i, depth in enumerate(depths)
    ]


def test_overlapping_requests_each_repartition_their_slice(spark, warehouse, pieces):
    load_requests(
        create_loader(warehouse),
        CaptureTable(create_single_partition_df(spark)),
        requests("hour", "year"),
    )
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == sorted(
        EXPECTED_KEYS * 2
    )
    assert get_sorted_column_values(warehouse.read("shop_image"), "ID") == EXPECTED_KEYS
    assert max(pieces) <= MAX_ROWS


def test_repartitioned_reload_overwrites_entire_partitioned_target(
    spark, warehouse, pieces
):
    warehouse.create(
        "shop_image",
        build_string_schema([*SHOPS.columns, *AUDIT_COLUMNS]),
        ["isDeleted"],
    )
    create_loader(warehouse).load(captures(spark, [make_shop_change("DELETE", "gone")]))
    create_loader(warehouse).load(create_single_partition_df(spark))
    assert get_sorted_column_values(warehouse.read("shop_image"), "ID") == EXPECTED_KEYS
    assert warehouse.partition_columns("shop_image") == ["isDeleted"]
    assert max(pieces) <= MAX_ROWS


def test_audit_finds_extra_rows_when_repartitioned_slice_is_loaded_twice(
    spark, warehouse, pieces
):
    loader = create_loader(warehouse)
    df = create_single_partition_df(spark)
    load_requests(loader, CaptureTable(df), requests("day", "day"))
    audit_df = audit_targets(loader, df).drop("enqueue_day")
    assert_rows_equal(
        audit_df, [("order_image", 200, 400, 0, 200), ("shop_image", 200, 200, 0, 0)]
    )
    assert max(pieces) <= MAX_ROWS


def create_duplicate_heavy_df(spark, *extra_rows):
    """Build a single partition the size of `ROWS` from one shop and duplicates of one order."""
    return captures(spark, [ROWS[1], *[ROWS[0]] * 399, *extra_rows]).coalesce(1)


def test_resumed_run_spreads_duplicates_across_partitions(
    spark, warehouse, pieces, tmp_path
):
    source = CaptureTable(create_duplicate_heavy_df(spark))
    ledger = Ledger(spark, str(tmp_path))
    run = ResumableRun(create_loader(warehouse), source, HUB, ledger)
    days = [TimeSlice.parse("2024-01-31 00:00:00", "day")]
    assert not run.run(days, may_write=lambda day, table: table == "order_image")
    assert run.run(days)
    assert [warehouse.read(target).count() for target in FEEDS.targets] == [399, 1]
    assert max(pieces) <= MAX_ROWS


def test_slice_with_few_duplicates_uses_hash_partitioning(spark, pieces, capsys):
    repartition_slice(create_single_partition_df(spark, ROWS[0])).explain()
    assert "hashpartitioning" in capsys.readouterr().out


def test_strict_load_spreads_rejected_duplicates_across_partitions(
    spark, warehouse, pieces
):
    with pytest.raises(RejectedRows) as exc_info:
        create_loader(warehouse, strict=True).load(
            create_single_partition_df(spark, *[make_capture(None)] * 300)
        )
    assert (exc_info.value.captured_rows, exc_info.value.rejected_rows) == (700, 300)
    assert all(warehouse.read(target).isEmpty() for target in FEEDS.targets)
    assert max(pieces) <= MAX_ROWS


def test_overlapping_requests_each_spread_duplicates_across_partitions(
    spark, warehouse, pieces
):
    source = CaptureTable(create_duplicate_heavy_df(spark))
    load_requests(create_loader(warehouse), source, requests("hour", "year"))
    assert [warehouse.read(target).count() for target in FEEDS.targets] == [798, 1]
    assert max(pieces) <= MAX_ROWS


def test_repartitioned_duplicates_are_all_written_to_partitioned_target(
    spark, warehouse, pieces
):
    warehouse.create(
        "order_image",
        build_string_schema([*ORDERS.columns, *AUDIT_COLUMNS]),
        ["isDeleted"],
    )
    create_loader(warehouse).load(
        create_duplicate_heavy_df(spark, order("DELETE", "gone"))
    )
    assert get_sorted_column_values(warehouse.read("order_image"), "isDeleted") == [
        *["false"] * 399,
        "true",
    ]
    assert max(pieces) <= MAX_ROWS


def test_large_audit_uses_more_tasks_than_session_shuffle_partitions(
    spark, warehouse, monkeypatch
):
    loader = create_loader(warehouse)
    df = create_single_partition_df(spark)
    loader.load(create_single_partition_df(spark, ROWS[0]))
    monkeypatch.setattr("landfall.changes.audit.is_small", lambda df: False)
    monkeypatch.setattr("landfall.changes.audit._MOST_COMPARED_BYTES", 4_000)
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    sc = spark.sparkContext
    job_group = warehouse.database
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, settings):
            audit_df = audit_targets(loader, df).drop("enqueue_day")
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(
        audit_df, [("order_image", 200, 201, 0, 1), ("shop_image", 200, 200, 0, 0)]
    )
    tracker = sc.statusTracker()
    stage_ids = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
    assert tracker.getStageInfo(max(stage_ids)).numTasks >= 20


def test_short_messages_of_wide_feed_are_repartitioned_by_output_size(
    spark, warehouse, pieces
):
    wide_feed = Feed(
        "shop.items", "item_image", ("ID", *(f"TRAIT_{i}" for i in range(200)))
    )
    feeds = Feeds([wide_feed, SHOPS])
    keys = EXPECTED_KEYS[:40]
    create_targets(warehouse, feeds)
    deletes = [
        make_capture(
            make_change("shop.items", "DELETE", {"ID": key}), sequence_number=int(key)
        )
        for key in keys
    ]
    ChangeLoader(feeds, warehouse, strict=True).load(
        captures(spark, deletes).coalesce(1)
    )
    loaded_df = warehouse.read("item_image").select(*wide_feed.columns, "isDeleted")
    assert_rows_equal(
        loaded_df, [(key, *[NOT_IN_SOURCE] * 200, "true") for key in keys]
    )
    assert max(pieces) <= len(keys) // 4
