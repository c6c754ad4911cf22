"""Enqueue, commit and folder timestamps of a message, in UTC regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.expressions import built_once, null_unless_matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@built_once
def enqueue_time(column: str = "enqueued_time_utc") -> Column:
    """Parse the time the event hub received the message, e.g. `2/1/2024 3:08:56 PM`."""
    regex = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AP]M"
    return _parse(F.col(column), regex, "M/d/yyyy h:mm:ss a")


@built_once
def commit_time(column: str = "commit_text") -> Column:
    """Parse the time the source committed the change, e.g. `2024-02-01T15:08:53.812`."""
    regex = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
    return _parse(F.col(column), regex, "yyyy-MM-dd'T'HH:mm:ss.SSS")


@built_once
def folder_time(column: str = "capture_path") -> Column:
    """Parse the time the capture file was opened from the last six segments of its path."""
    path_suffix = F.substring_index(column, "/", -6)
    return _parse(path_suffix, r"(?!0000)\d{4}(?:/\d\d){5}", "yyyy/MM/dd/HH/mm/ss")


@built_once
def folder_hour() -> Column:
    return hour_start(folder_time())


@built_once
def folder_day() -> Column:
    return day_of(folder_time())


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, since the Unix epoch, of the fixed-length period containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_index.cast("bigint") * period_seconds)


def hour_start(timestamp: Column | str) -> Column:
    return period_start(period_number(timestamp, HOUR), HOUR)


def day_of(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def day_start(day: Column) -> Column:
    return period_start(F.unix_date(day), DAY)


def _parse(text: Column, regex: str, fmt: str) -> Column:
    """Parse a UTC timestamp. Return null unless `text` fully matches `regex` and is valid."""
    return F.try_to_timestamp(
        F.concat(null_unless_matches(text, regex), F.lit(" Z")), F.lit(f"{fmt} X")
    )
