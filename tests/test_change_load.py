"""Tests for the CDC load job, including failure handling and recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.types import IntegerType

from landfall.changes.load import (
    ChangeLoader,
    TargetsFailed,
    create_targets,
    load_changes,
)
from landfall.changes.repair import replay_quarantine
from landfall.changes.resume import ResumableRun
from landfall.changes.withdrawal import ReversibleLoader
from landfall.errors import InvalidFeeds, InvalidLaunch, RejectedRows
from landfall.plans.feeds import AUDIT_COLUMNS, Feed, Feeds
from landfall.plans.slices import TimeSlice
from landfall.session import session_settings
from landfall.sinks.ledger import FINISHED, STARTED, Ledger
from landfall.sinks.quarantine import CHANGE_QUARANTINE
from landfall.sinks.warehouse import build_string_schema
from landfall.sources.captures import CaptureTable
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
    list_table_names,
)
from tests.comparing import assert_rows_equal

FEEDS = Feeds([ORDERS, SHOPS])
DAYS = [TimeSlice.parse(f"2024-01-0{day} 00:00:00", "day") for day in (1, 2)]
TWO_DAY_CAPTURES = [
    make_capture(order("INSERT", 1), "2024-01-01 08:00:00"),
    make_capture(make_shop_change("INSERT", 1), "2024-01-01 08:00:00"),
    *[make_capture(order("INSERT", 2), "2024-01-02 08:00:00")] * 2,
    make_capture(make_shop_change("REFRESH", 2), "2024-01-02 08:00:00"),
    make_capture("cut off", "2024-01-02 08:00:00"),
]


@pytest.fixture
def loader(warehouse):
    create_targets(warehouse, FEEDS)
    return ChangeLoader(FEEDS, warehouse, strict=False)


def keys(warehouse, target):
    return get_sorted_column_values(warehouse.read(target), "ID")


def test_rerun_appends_duplicates_and_refresh_overwrites(spark, loader, warehouse):
    initial_df = captures(spark, [order("INSERT", 1), make_shop_change("INSERT", 1)])
    loader.load(initial_df)
    loader.load(initial_df)
    report = loader.load(
        captures(spark, [make_shop_change("INSERT", 2), make_shop_change("REFRESH", 3)])
    )
    assert keys(warehouse, "order_image") == ["1", "1"]
    assert keys(warehouse, "shop_image") == ["2", "3"]
    outcomes = [
        (write.status, write.write_mode, write.rows_written) for write in report.targets
    ]
    assert outcomes == [("no_rows", None, 0), ("written", "overwrite", 2)]


def test_small_target_is_written_as_single_file(spark, loader, warehouse):
    loader.load(
        captures(spark, [order("INSERT", key) for key in range(40)]).repartition(8)
    )
    assert len(warehouse.read("order_image").inputFiles()) == 1


def test_refresh_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse
):
    schema = build_string_schema([*SHOPS.columns, *AUDIT_COLUMNS])
    warehouse.create("shop_image", schema, partition_by=AUDIT_COLUMNS[-1:])
    loader = ChangeLoader(Feeds([SHOPS]), warehouse)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for key, operation in enumerate(["INSERT", "REFRESH"]):
            body = make_change(
                "shop.shops", operation, {"ID": key}, transactionId=f"t{key}"
            )
            loader.load(captures(spark, [body]))
    assert keys(warehouse, "shop_image") == ["1"]


@pytest.mark.parametrize(
    "layout", ["orc", f"parquet PARTITIONED BY ({AUDIT_COLUMNS[-1]})"]
)
def test_refresh_failing_mid_write_preserves_existing_rows(spark, warehouse, layout):
    columns = (
        f"ID string, NAME varchar(6), {build_string_schema(AUDIT_COLUMNS).toDDL()}"
    )
    spark.sql(
        f"CREATE TABLE {warehouse.database}.shop_image ({columns}) USING {layout}"
    )
    loader = ChangeLoader(Feeds([SHOPS]), warehouse)
    loader.load(captures(spark, [make_shop_change("INSERT", 1)]))
    with pytest.raises(TargetsFailed, match="length"):
        loader.load(
            captures(
                spark,
                [
                    make_shop_change("REFRESH", 2),
                    make_shop_change("REFRESH", 3, "far too long"),
                ],
            )
        )
    assert keys(warehouse, "shop_image") == ["1"]
    loader.load(captures(spark, [make_shop_change("REFRESH", 4)]))
    assert keys(warehouse, "shop_image") == ["4"] and list_table_names(warehouse) == [
        "shop_image"
    ]
    assert warehouse.read("shop_image").inputFiles()[0].endswith(layout.split()[0])


def test_staged_rows_replace_target_if_overwrite_fails(
    spark, loader, warehouse, monkeypatch
):
    def truncate_and_fail(table, mode, rows):
        warehouse.truncate(table)
        spark.sql("SELECT raise_error('lost on purpose')").collect()

    loader.load(captures(spark, [make_shop_change("INSERT", 1)]))
    monkeypatch.setattr(warehouse, "_overwrite", truncate_and_fail)
    loader.load(captures(spark, [make_shop_change("REFRESH", 2)]))
    assert keys(warehouse, "shop_image") == ["2"]


def test_target_names_are_case_sensitive(spark, loader, warehouse):
    captures_df = captures(spark, [make_shop_change("INSERT", 1)])
    wrong_case_feeds, new_feeds = (
        Feeds([replace(SHOPS, target_table=name)]) for name in ("Shop_Image", "Shops")
    )
    with pytest.raises(TargetsFailed) as exc_info:
        ChangeLoader(wrong_case_feeds, warehouse).load(captures_df)
    assert exc_info.value.report.targets[0].status == "missing_target"
    create_targets(warehouse, new_feeds)
    ChangeLoader(new_feeds, warehouse).load(captures_df)
    assert (keys(warehouse, "shop_image"), keys(warehouse, "Shops")) == ([], ["1"])


def test_range_is_staged_by_target_instead_of_cached(spark, loader):
    captures_df = captures(
        spark, [*TWO_DAY_CAPTURES, make_change("shop.staff", "INSERT", {})]
    )
    with loader.stage(captures_df, "day") as parsed:
        assert (parsed.captured_rows, parsed.rejected_rows) == (7, 1)
        files = get_sorted_column_values(
            parsed.images("shop_image"), "_metadata.file_path"
        )
        assert len(files) == 2 and all(
            "/target_table=shop_image/" in file for file in files
        )


def test_casts_to_target_types_and_nulls_invalid_values(spark, warehouse):
    schema = build_string_schema(["number", "title", *AUDIT_COLUMNS])
    schema["number"].dataType = IntegerType()
    warehouse.create("shop_image", schema)
    ChangeLoader(Feeds([SHOPS]), warehouse).load(
        captures(
            spark, [make_shop_change("INSERT", 7), make_shop_change("INSERT", "seven")]
        )
    )
    assert get_sorted_column_values(warehouse.read("shop_image"), "number") == [None, 7]


def test_strict_load_writes_nothing_if_any_row_is_rejected(spark, loader, warehouse):
    with pytest.raises(RejectedRows, match="1 of 6"):
        ChangeLoader(FEEDS, warehouse).load(captures(spark, TWO_DAY_CAPTURES))
    assert keys(warehouse, "order_image") == keys(warehouse, "shop_image") == []
    assert not warehouse.exists(CHANGE_QUARANTINE)


def test_valid_targets_are_written_when_others_fail(spark, loader, warehouse):
    loader.load(captures(spark, [make_shop_change("INSERT", 1)]))
    extra_column_feed = Feed("shop.shops", "shop_image", ("ID", "NAME", "CITY"))
    feeds = Feeds(
        [Feed("shop.staff", "staff_image", ("ID",)), extra_column_feed, ORDERS]
    )
    bodies = [
        make_change("shop.staff", "INSERT", {}),
        make_shop_change("REFRESH", 2),
        order("INSERT", 3),
    ]
    with pytest.raises(TargetsFailed) as exc_info:
        ChangeLoader(feeds, warehouse).load(captures(spark, bodies))
    statuses = [write.status for write in exc_info.value.report.targets]
    assert statuses == ["missing_target", "column_mismatch", "written"]
    assert (keys(warehouse, "shop_image"), keys(warehouse, "order_image")) == (
        ["1"],
        ["3"],
    )
    assert not warehouse.exists("staff_image")


def test_validates_arguments_and_feeds_before_reading_archive(spark, tmp_path):
    feed_file = tmp_path / "feeds.json"
    feed_file.write_text('{"feedList": [{}]}')
    source_args = ("no-such-scheme://archive", "ns", "hub", str(feed_file))
    with pytest.raises(InvalidLaunch, match="bad_depth"):
        load_changes(spark, "2024-01-01 00:00:00", "week", *source_args)
    with pytest.raises(InvalidFeeds, match="no_feed"):
        load_changes(spark, "2024-01-01 00:00:00", "day", *source_args)


def assert_both_days_loaded_once(warehouse):
    assert keys(warehouse, "order_image") == ["1", "2", "2"]
    assert keys(warehouse, "shop_image") == ["2"]
    assert get_sorted_column_values(warehouse.read(CHANGE_QUARANTINE), "body") == [
        b"cut off"
    ]


def test_interrupted_run_resumes_and_rerun_is_noop(spark, loader, warehouse, tmp_path):
    def run_load(should_write):
        ledger = Ledger(spark, str(tmp_path))
        source = CaptureTable(captures(spark, TWO_DAY_CAPTURES))
        return ResumableRun(loader, source, HUB, ledger).run(DAYS, should_write)

    assert not run_load(lambda day, table: (day, table) != (DAYS[1], "shop_image"))
    assert keys(warehouse, "order_image") == ["1", "2", "2"]
    assert keys(warehouse, "shop_image") == ["1"]
    assert run_load(lambda day, table: True)
    assert run_load(lambda day, table: pytest.fail("nothing is left to write"))
    assert_both_days_loaded_once(warehouse)


def test_crash_between_write_and_ledger_update_creates_no_duplicates(
    spark, loader, warehouse, tmp_path
):
    class CrashingLedger(Ledger):
        def record(self, time_slice, table, stage):
            if (time_slice, stage) == (DAYS[1], FINISHED):
                raise ConnectionError
            super().record(time_slice, table, stage)

    source = CaptureTable(captures(spark, TWO_DAY_CAPTURES))
    with pytest.raises(ConnectionError):
        ResumableRun(loader, source, HUB, CrashingLedger(spark, str(tmp_path))).run(
            DAYS
        )
    ResumableRun(loader, source, HUB, Ledger(spark, str(tmp_path))).run(DAYS)
    assert_both_days_loaded_once(warehouse)


def test_resume_completes_partial_write(spark, loader, warehouse, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    loader.load(captures(spark, TWO_DAY_CAPTURES[:3]))
    ledger.record_complete(DAYS[0])
    ledger.record(DAYS[1], "order_image", STARTED)
    ResumableRun(
        loader, CaptureTable(captures(spark, TWO_DAY_CAPTURES)), HUB, ledger
    ).run(DAYS)
    assert_both_days_loaded_once(warehouse)


def test_recovery_compares_only_existing_rows_in_same_slice(
    spark, loader, warehouse, monkeypatch
):
    def spy_except_all(df, existing_df):
        compared_counts.append(existing_df.count())
        return original_except_all(df, existing_df)

    captures_df = captures(spark, TWO_DAY_CAPTURES)
    compared_counts = []
    original_except_all = type(captures_df).exceptAll
    loader.load(captures_df)
    monkeypatch.setattr(type(captures_df), "exceptAll", spy_except_all)
    with loader.parse(DAYS[1].rows_of(captures_df)) as parsed:
        loader.write_target(parsed, "order_image", redo=True)
    assert compared_counts == [2] and keys(warehouse, "order_image") == ["1", "2", "2"]


def test_rolling_back_refresh_restores_overwritten_rows(spark, loader, warehouse):
    loader.load(captures(spark, [make_shop_change("INSERT", 0)]))
    archive_df = captures(spark, TWO_DAY_CAPTURES)
    for day in (*DAYS, DAYS[0]):
        ReversibleLoader(loader, archive_df).load(day.rows_of(archive_df))
    assert_both_days_loaded_once(warehouse)
    rollback_results = [
        ReversibleLoader(loader, archive_df).withdraw(DAYS[1]) for _ in range(2)
    ]
    assert rollback_results == [FEEDS.targets, []]
    assert (keys(warehouse, "order_image"), keys(warehouse, "shop_image")) == (
        ["1"],
        ["0", "1"],
    )
    assert warehouse.read(CHANGE_QUARANTINE).isEmpty()


def test_replay_loads_repairable_rows_and_leaves_others_quarantined(
    spark, loader, warehouse
):
    def make_update_without_before_image(key, due):
        return make_capture(
            make_change(
                "shop.orders", "UPDATE", {"ID": key, "DUE": due}, changeSequence="2"
            )
        )

    unrepairable_row = make_update_without_before_image(2, "b")
    captures_df = captures(
        spark,
        [
            order("INSERT", 1, "a", changeSequence="1"),
            *[make_update_without_before_image(1, "b")] * 2,
            unrepairable_row,
        ],
    )
    loader.load(captures_df)
    for _ in range(2):
        replay_quarantine(warehouse, captures_df, ORDERS)
    assert_rows_equal(
        warehouse.read("order_image").select("DUE", "isDeleted", "audit_msg_operation"),
        [("a", "false", "INSERT"), ("b", "false", "UPDATE"), ("a", "true", "UPDATE")],
    )
    assert_rows_equal(
        warehouse.read(CHANGE_QUARANTINE).select("body"), [(unrepairable_row[-1],)]
    )
    assert list_table_names(warehouse) == [CHANGE_QUARANTINE, *FEEDS.targets]
