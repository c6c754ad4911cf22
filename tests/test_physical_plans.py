"""Guard the physical plans of the CDC and web jobs against scalability regressions."""

import pytest

from landfall.dataset import POLICY, Dataset
from landfall.operators.changes import apply_changes
from landfall.operators.events import flatten
from landfall.plans.feeds import Feeds
from landfall.plans.slices import TimeSlice


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_jobs_scan_once_without_shuffles_joins_or_python_udfs(data, plan):
    for df in (apply_changes(data.cdc, data.feeds()), flatten(data.web)):
        plan_text = plan(df)
        assert plan_text.count("Location:") == 1
        assert not any(
            node in plan_text for node in ("Exchange", "Join", "Python", "ExistingRDD")
        )


def test_filters_on_parsed_columns_do_not_reparse_json(data, plan):
    images_df = apply_changes(data.cdc, Feeds([POLICY]))
    flattened_df = flatten(data.web)
    for df, condition in (
        (images_df, "cells[0] > '5'"),
        (flattened_df, "channel <> page_name"),
    ):
        assert plan(df.filter(condition)).count("from_json(") == plan(df).count(
            "from_json("
        )


def test_slice_filter_is_pushed_down_through_parsing_to_scan(data, plan):
    day = TimeSlice.parse("2024-01-31 00:00:00", "day")
    plan_text = plan(
        day.rows_of(apply_changes(data.cdc, Feeds([POLICY]), "capture_path"))
    )
    assert "StringContains(capture_path,2024/01/31/)" in plan_text
    assert "message_key" not in plan_text
