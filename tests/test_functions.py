"""Tests for timestamp parsing and string-to-type conversions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall.functions import cells, times
from tests.building import make_df
from tests.comparing import assert_rows_equal

CASES = {
    "enqueue time": (
        lambda: times.enqueue_time("text"),
        {
            "2/1/2024 3:08:56 PM": datetime(2024, 2, 1, 15, 8, 56),
            "12/31/2023 12:00:00 AM": datetime(2023, 12, 31),
            "2/30/2024 3:08:56 PM": None,
            "2/1/2024 15:08:56 PM": None,
            "2/1/2024 3:08:56 PM\n": None,
            "2024-02-01 15:08:56": None,
        },
    ),
    "commit time": (
        lambda: times.commit_time("text"),
        {
            "2024-02-01T15:08:53.812": datetime(2024, 2, 1, 15, 8, 53, 812000),
            "2024-02-01 15:08:53.812": None,
            "2024-02-01T24:00:00.000": None,
            "": None,
        },
    ),
    "folder hour": (
        lambda: times.hour_start(times.folder_time("text")),
        {
            "a/b/0/2024/01/31/23/59/59": datetime(2024, 1, 31, 23),
            "a/b/0/2024/1/31/23/59/59": None,
            "a/b/0/2024/01/31/23/59": None,
        },
    ),
    "folder day": (
        lambda: times.day_of(times.folder_time("text")),
        {
            "0/2024/01/31/23/59/59": date(2024, 1, 31),
            "0/1969/12/31/23/00/00": date(1969, 12, 31),
        },
    ),
    "amount": (
        lambda: cells.as_amount(F.col("text")),
        {
            "17.125": Decimal("17.13"),
            "-17.125": Decimal("-17.13"),
            "999999999.999": Decimal("1000000000.00"),
            "0.004" + "9" * 60: Decimal("0.00"),
            **dict.fromkeys(
                ["1,204.00", "1.0E10", "1234567890", ".5", "5.", " 5", "+5", "５"]
            ),
        },
    ),
    "integer": (
        lambda: cells.as_integer(F.col("text")),
        {
            "-007": -7,
            "9" * 18: int("9" * 18),
            **dict.fromkeys(["9" * 19, "1.0", "1 ", "1\n", ""]),
        },
    ),
    "date": (
        lambda: cells.as_date(F.col("text")),
        {
            "2024-02-29": date(2024, 2, 29),
            **dict.fromkeys(["2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29T00"]),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_conversion(spark, name):
    convert, expected = CASES[name]
    expected = {**expected, None: None}
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(input_df.select("text", convert()), list(expected.items()))
