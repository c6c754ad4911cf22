"""Mapping from web event JSON keys to table column names."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.errors import ColumnMismatch

# JSON keys in the standard event table, in column order. Dots are literal, not nested paths.
STANDARD_KEYS = (
    "event_action",
    "event_category",
    "event_label",
    "event_name",
    "meta.viewport",
    "meta.format-detection",
    "meta.description",
    "meta.application-name",
    "meta.msapplication-TileColor",
    "meta.msapplication-TileImage",
    "dom.referrer",
    "dom.title",
    "dom.domain",
    "dom.query_string",
    "dom.hash",
    "dom.url",
    "dom.pathname",
    "dom.viewport_height",
    "dom.viewport_width",
    "ut.domain",
    "ut.version",
    "ut.event",
    "ut.session_id",
    "ut.account",
    "ut.profile",
    "ut.env",
    "ut.visitor_id",
    "page_name_hier",
    "page_name",
    "page_type",
    "user_agent",
    "ancilliary_cover_level",
    "ancilliary_product_description",
    "ancilliary_product_id",
    "hospital_cover_level",
    "hospital_product_description",
    "hospital_product_id",
    "cover_code",
    "cover_description",
    "cover_type",
    "member_id_hash",
    "suffix_id",
    "logged_in_state",
    "channel",
    "site_server",
    "pre_start",
    "arrears_flag",
)

# Placeholder for missing or empty values in the standard event table.
DEFAULT_FILL_VALUE = "NV"

# Column that stores each event's full raw message.
RAW_MESSAGE = "fullmsg"

# Trim spaces and one leading underscore, then replace invalid characters with underscores.
_CLEANING_RULES = ((r"\A *_?| +(?![\s\S])", ""), (r"[^0-9A-Za-z]", "_"))


def column_name(json_key: str) -> str:
    """Sanitize a JSON key into a valid column name, e.g. `_cmp.source` becomes `cmp_source`."""
    for pattern, replacement in _CLEANING_RULES:
        json_key = re.sub(pattern, replacement, json_key)
    return json_key


def keys_by_column(json_keys: Iterable[str]) -> dict[str, str]:
    """Map column names to JSON keys, keeping the last key when several share a column name.

    Keys that collide with the reserved raw message column are dropped. Raises `ColumnMismatch`
    if column names differ only in case, since a table cannot contain both.
    """
    columns = {column_name(json_key): json_key for json_key in json_keys}
    columns.pop(RAW_MESSAGE, None)
    name_counts = Counter(name.lower() for name in (*columns, RAW_MESSAGE))
    if conflicts := [
        key for name, key in columns.items() if name_counts[name.lower()] > 1
    ]:
        raise ColumnMismatch(
            f"the columns of the keys {conflicts} would differ only in case"
        )
    return columns


def resolve_column_names(entries_df: DataFrame) -> DataFrame:
    """Add the sanitized `column_name` and an `is_kept` flag to a DataFrame of key list entries.

    `is_kept` marks the last entry per list and column name, excluding the raw message column.
    """
    name_col = F.col("json_key")
    for pattern, replacement in _CLEANING_RULES:
        name_col = F.regexp_replace(name_col, pattern, replacement)
    last_entry_id = F.max("entry_id").over(
        Window.partitionBy("list_name", "column_name")
    )
    is_kept = (F.col("entry_id") == last_entry_id) & (
        F.col("column_name") != RAW_MESSAGE
    )
    return entries_df.withColumn("column_name", name_col).withColumn("is_kept", is_kept)
