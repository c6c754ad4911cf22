"""Expressions for cells, the string values of a source row's configured columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.expressions import null_unless_matches

# Placeholder stored in a source-image table when a configured column is missing from the message.
NOT_IN_SOURCE = "COL NOT IN SOURCE"


def cell(image: Column, key: Column | str) -> Column:
    """Return a row image's value for `key`, or `NOT_IN_SOURCE` if absent. JSON null stays null."""
    return F.coalesce(
        image[key], F.when(~F.map_contains_key(image, key), NOT_IN_SOURCE)
    )


def has_value(value: Column) -> Column:
    """Check that a cell is neither null nor missing from the source."""
    return value.isNotNull() & (value != NOT_IN_SOURCE)


def as_integer(value: Column) -> Column:
    return null_unless_matches(value, r"-?\d{1,18}").cast("bigint")


def as_date(value: Column) -> Column:
    """Parse a cell as a yyyy-MM-dd date, returning null if it is invalid."""
    return null_unless_matches(value, r"(?!0000)\d{4}-\d\d-\d\d").try_cast("date")


def as_amount(value: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to the nearest cent; null if invalid."""
    return null_unless_matches(value, r"-?\d{1,9}(?:\.\d+)?").cast("decimal(12,2)")


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")
