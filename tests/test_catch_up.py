"""Running the catch-up plan backfills missing target rows without adding surplus rows."""

from functools import partial

from pyspark.sql import functions as F

from landfall.captures.catch_up import catch_up_launches
from landfall.changes.audit import audit_targets
from landfall.changes.launches import load_requests
from landfall.changes.load import ChangeLoader, create_targets
from landfall.dataset import Dataset
from landfall.plans.feeds import Feeds
from landfall.sources.captures import CaptureTable
from landfall.storage import materialize
from tests.building import (
    ORDERS,
    SHOPS,
    make_capture,
    captures,
    get_sorted_column_values,
    make_df,
    order,
    make_shop_change,
)
from tests.comparing import assert_rows_equal

REQUESTS_SCHEMA = (
    "request_id bigint, job_name string, slice_text string, slice_depth string, "
    "hub_namespace string, hub_entity string"
)


def run_change_requests(loader, captures_df, requests_df):
    """Run the CDC load requests and return the total missing and surplus row counts."""
    ordered_requests = (
        requests_df.filter("job_name = 'cdc'").orderBy("request_id").collect()
    )
    load_requests(loader, CaptureTable(captures_df), ordered_requests)
    audit_df = audit_targets(loader, captures_df)
    return tuple(audit_df.agg(F.sum("missing_rows"), F.sum("surplus_rows")).first())


def test_missed_refresh_replays_later_rows_only_for_its_target(spark, warehouse):
    def make_capture_on_day(day, body):
        return make_capture(body, f"2024-01-0{day} 10:00:00")

    feeds = Feeds([ORDERS, SHOPS])
    rows = [
        make_capture_on_day(
            day, make_shop_change("REFRESH" if day == 2 else "INSERT", day)
        )
        for day in (1, 2, 3)
    ]
    rows += [make_capture_on_day(day, order("INSERT", day)) for day in (1, 3)]
    row_without_slice = (
        *rows[-1][:5],
        "landing/dbchanges/stray",
        order("INSERT", 9).encode(),
    )
    rows = captures(spark, [*rows, row_without_slice])
    requests_df = make_df(
        spark,
        [(7, "cdc", "2024-1-3 0:0:0", "day", "LANDING", "dbchanges")],
        REQUESTS_SCHEMA,
    )
    plan_df = catch_up_launches(requests_df, rows, rows.limit(0), feeds)
    assert_rows_equal(
        plan_df.drop("job_name", "hub_namespace", "hub_entity"),
        [
            (
                8,
                "2024-01-01 00:00:00",
                "day",
                "2024-01-01 00:00:00",
                ["order_image"],
                1,
            ),
            (9, "2024-01-02 00:00:00", "day", "2024-01-03 00:00:00", ["shop_image"], 2),
        ],
    )
    create_targets(warehouse, feeds)
    loader = ChangeLoader(feeds, warehouse)
    assert [run_change_requests(loader, rows, df) for df in (requests_df, plan_df)] == [
        (2, 0),
        (0, 0),
    ]
    assert get_sorted_column_values(warehouse.read("shop_image"), "ID") == ["2", "3"]


def test_catch_up_leaves_no_missing_rows_or_pending_launches(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    loader = ChangeLoader(
        dataset.feeds(), dataset.warehouse(earlier_rows=False), strict=False
    )
    build_plan = partial(
        catch_up_launches, changes=dataset.cdc, events=dataset.web, feeds=loader.feeds
    )
    requests_df = dataset.table("load_requests")
    missing_before, surplus_before = run_change_requests(
        loader, dataset.cdc, requests_df
    )
    plan_df = materialize(build_plan(requests_df))
    missing_after, surplus_after = run_change_requests(loader, dataset.cdc, plan_df)
    assert missing_before > 0 == missing_after and surplus_after <= surplus_before
    assert build_plan(
        requests_df.unionByName(plan_df, allowMissingColumns=True)
    ).isEmpty()
