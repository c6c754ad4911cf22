"""Feed configuration: maps source tables and their columns to source-image tables.

Example feed file:

    {"feedList": [{"feed": {
        "sourceTableName": "core.policy",
        "targetSourceImageTable": "policy_image",
        "isBusinessDateUpdatePossible": true,
        "schema": [{"columnName": "POLICY_ID", "isBusinessDate": false},
                   {"columnName": "START_DATE", "isBusinessDate": true}]}}]}
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import InvalidFeeds
from landfall.functions.expressions import nested_literal

# Appended after the configured columns in every source-image table.
AUDIT_COLUMNS = (
    "isDeleted",
    "audit_eventhub_SequenceNumber",
    "audit_eventhub_Offset",
    "audit_eventhub_EnqueuedTimeUtc",
    "audit_msg_operation",
    "audit_msg_changeSequence",
    "audit_msg_timestamp",
    "audit_msg_streamPosition",
    "audit_msg_transactionId",
)

# JSON keys in a feed file.
FEED_LIST = "feedList"
FEED = "feed"
SOURCE = "sourceTableName"
TARGET = "targetSourceImageTable"
DATE_MAY_MOVE = "isBusinessDateUpdatePossible"
COLUMNS = "schema"
COLUMN_NAME = "columnName"
IS_BUSINESS_DATE = "isBusinessDate"

# Sentinel feed number for file-level validation errors.
WHOLE_FILE = -1

# Spark map lookups are linear scans, so larger feed lists are split across multiple maps.
_FEEDS_PER_MAP = 32


@dataclass(frozen=True)
class Feed:
    """Mapping from a source table to its target table. The first column is the row key."""

    source_table: str
    target_table: str
    columns: tuple[str, ...]
    business_date: str | None = None
    feed_no: int = 0

    def __post_init__(self):
        object.__setattr__(self, "source_table", self.source_table.lower())

    def cell(self, column: str, cells_col: str = "cells") -> Column:
        """Extract a configured column from this feed's array of cell values."""
        return F.get(cells_col, self.columns.index(column))

    def named_cells(self, *columns: str, cells_col: str = "cells") -> list[Column]:
        """Extract the given columns (default: all), aliased to the lowercase names tables use."""
        return [
            self.cell(name, cells_col).alias(name.lower())
            for name in columns or self.columns
        ]


class Feeds:
    """Active feeds, deduplicated by source table (case-insensitive), keeping the first listed."""

    def __init__(self, feeds: Iterable[Feed]):
        self._by_table: dict[str, Feed] = {}
        for feed in feeds:
            self._by_table.setdefault(feed.source_table, feed)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Feeds":
        """Read and validate a feed file. If `path` contains several, use the first by name."""
        file_row = get_first_file(read_feed_files(spark, path)).first()
        return cls.parse(file_row.file_text if file_row else "")

    @classmethod
    def parse(cls, text: str) -> "Feeds":
        """Parse a feed file's JSON. If invalid, raise `InvalidFeeds` listing every error."""
        entries = [_get_field(entry, FEED) for entry in _parse_feed_list(text)]
        errors = [
            (i, error)
            for i, feed in enumerate(entries)
            for error in _validate_feed(feed)
        ]
        if errors:
            raise InvalidFeeds(errors)
        return cls(
            Feed(
                feed[SOURCE],
                feed[TARGET],
                _get_column_names(feed),
                _get_business_date_name(feed),
                i,
            )
            for i, feed in enumerate(entries)
        )

    def __iter__(self) -> Iterator[Feed]:
        return iter(self._by_table.values())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Feeds) and tuple(self) == tuple(other)

    def __hash__(self) -> int:
        return hash(tuple(self))

    def __getitem__(self, source_table: str) -> Feed:
        return self._by_table[source_table.lower()]

    @property
    def tables(self) -> list[str]:
        return list(self._by_table)

    @property
    def targets(self) -> list[str]:
        return list(dict.fromkeys(feed.target_table for feed in self))

    def into(self, *targets: str) -> "Feeds":
        """Return the feeds that write to any of `targets`."""
        return Feeds(feed for feed in self if feed.target_table in targets)

    def lookup(self, value: Callable[[Feed], object], data_type: str) -> Column:
        """Return `value(feed)` for each row's `source_table`, or null if no feed matches.

        Uses a literal hash table, so routing needs no join or shuffle and the per-row cost is
        independent of the number of feeds.
        """
        buckets: list[dict] = [
            {} for _ in range(1 + len(self._by_table) // _FEEDS_PER_MAP)
        ]
        for name, feed in self._by_table.items():
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value(feed)
        table_col = F.col("source_table")
        bucket_index = (
            (F.crc32(table_col) % len(buckets)).cast("int") if len(buckets) > 1 else 0
        )
        return nested_literal(buckets, f"array<map<string,{data_type}>>")[bucket_index][
            table_col
        ]


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as a single (file_name, file_text) row."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", F.col("value").alias("file_text"))


def get_first_file(files_df: DataFrame) -> DataFrame:
    return files_df.orderBy("file_name").limit(1)


def _parse_feed_list(text: str) -> list:
    try:
        # NaN and Infinity are not valid JSON; parsing them with `int` rejects them.
        entries = _get_field(json.loads(text, parse_constant=int), FEED_LIST)
    except ValueError:
        raise InvalidFeeds([(WHOLE_FILE, "bad_json")]) from None
    if not isinstance(entries, list):
        raise InvalidFeeds([(WHOLE_FILE, "no_feed_list")])
    return entries


def _validate_feed(feed: object) -> list[str]:
    if not isinstance(feed, dict):
        return ["no_feed"]
    names = _get_column_names(feed)
    target_columns = [
        name.lower() for name in (*names, *AUDIT_COLUMNS) if _is_valid_name(name)
    ]
    checks = {
        "no_source": not _is_valid_name(feed.get(SOURCE)),
        "no_target": not _is_valid_name(feed.get(TARGET)),
        "bad_flag": not isinstance(feed.get(DATE_MAY_MOVE), bool),
        "no_business_date": feed.get(DATE_MAY_MOVE) is True
        and not _get_business_date_columns(feed),
        "bad_columns": not names or not all(map(_is_valid_name, names)),
        "repeated_column": len(set(target_columns)) < len(target_columns),
    }
    return [error for error, failed in checks.items() if failed]


def _get_columns(feed: dict) -> list:
    return feed[COLUMNS] if isinstance(feed.get(COLUMNS), list) else []


def _get_column_names(feed: dict) -> tuple:
    return tuple(_get_field(column, COLUMN_NAME) for column in _get_columns(feed))


def _get_business_date_columns(feed: dict) -> list[dict]:
    return [
        column
        for column in _get_columns(feed)
        if _get_field(column, IS_BUSINESS_DATE) is True
    ]


def _get_business_date_name(feed: dict) -> str | None:
    return (
        _get_business_date_columns(feed)[0][COLUMN_NAME]
        if feed[DATE_MAY_MOVE]
        else None
    )


def _get_field(value: object, key: str) -> object:
    return value.get(key) if isinstance(value, dict) else None


def _is_valid_name(value: object) -> bool:
    return isinstance(value, str) and value != ""
