"""Transform change data capture (CDC) messages into source-image rows.

A message is `{"message": {"data": {...}, "beforeData": {...}, "headers": {...}}}`, with the source
table name in `data.schema_table`. The steps are `open_envelopes`, `route_envelopes` and
`with_images`; together they need one pass over the message bodies and no shuffle.

    operation                              rows written to the target
    DELETE                                 data (deleted)
    UPDATE that changes the business date  data (live) and beforeData (deleted; the cancelling row)
    any other                              data (live)
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.cells import cell
from landfall.functions.expressions import (
    bind,
    built_once,
    block_filter_pushdown,
    quoted,
    with_columns_computed_once,
)
from landfall.functions.json_objects import (
    MEMBERS,
    distinct_members,
    fields,
    may_contain_any,
    reparse_typed,
    with_parsed_object,
)
from landfall.plans.feeds import AUDIT_COLUMNS, Feeds
from landfall.sinks.quarantine import QUARANTINE_COLUMNS
from landfall.sources.captures import has_bad_encoding, repartition_for_parsing

# The key in `data` that holds the source table name.
TABLE_KEY = "schema_table"

# Maps message headers to column names, in audit column order.
HEADERS = {
    "operation": "operation",
    "changeSequence": "change_sequence",
    "timestamp": "commit_text",
    "streamPosition": "stream_position",
    "transactionId": "transaction_id",
}

# Maps each row image's column name to its JSON key in the message.
_IMAGE_KEYS = {"data": "data", "before": "beforeData"}

BOTH_IMAGES = ("data", "before")
DATA_ONLY = ("data",)
NO_IMAGES = ()

# With more table names than this, the substring prefilter costs about as much as it saves.
_MAX_SEARCHED_TABLES = 3

# Spark generates code for unrolled cell lookups but interprets `transform`. Above this many cells,
# though, the generated method becomes too large for the JVM to optimise.
_MAX_UNROLLED_CELLS = 12


class RoutingResult(NamedTuple):
    """Column expressions describing how an envelope is routed for a set of feeds."""

    target_table: Column  # null if no feed matches
    reason: Column  # rejection reason; null if not rejected
    moved: Column  # whether the update changes the row's business date


def open_envelopes(captures: DataFrame) -> DataFrame:
    """Add `schema_table`, `source_table` (its lowercase form), `data`, `before` and the headers.

    All capture rows are kept, with nulls for missing fields. Both images map keys to strings.
    """
    return _open(
        repartition_for_parsing(captures), BOTH_IMAGES, typed=False, exact=True
    )


def read_changes(
    captures: DataFrame,
    tables: Sequence[str] | None = None,
    operation: str | None = None,
    images: tuple[str, ...] = BOTH_IMAGES,
    typed: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Return the envelopes that have a table and an operation, optionally filtered on either.

    A substring prefilter avoids parsing bodies that cannot match, and only the requested `images`
    are parsed. If `typed`, the images map key tokens to value tokens. Callers that only route
    changes can disable `exact`, since no routing rule depends on how a value is formatted.
    """
    df = repartition_for_parsing(captures)
    predicate = F.expr("source_table IS NOT NULL AND operation IS NOT NULL")
    if operation is not None:
        df = df.filter(may_contain_any(F.col("body").cast("string"), [operation]))
        predicate &= F.col("operation") == operation
    if tables is not None:
        df = (
            prefilter_by_tables(df, tables)
            if len(tables) <= _MAX_SEARCHED_TABLES
            else df
        )
        predicate &= F.col("source_table").isin(*tables)
    return _open(df, images, typed, exact).filter(predicate)


def prefilter_by_tables(captures: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Keep the capture rows that may belong to `tables`, without parsing their bodies."""
    lowercased = with_columns_computed_once(
        captures, _lowered=F.lower(F.col("body").cast("string"))
    )
    return lowercased.filter(may_contain_any(F.col("_lowered"), tables)).drop(
        "_lowered"
    )


def route_envelopes(envelopes: DataFrame, feeds: Feeds) -> DataFrame:
    """Add the `RoutingResult` columns for the given feeds."""
    return with_columns_computed_once(envelopes, **verdict(feeds)._asdict())


@built_once
def verdict(feeds: Feeds) -> RoutingResult:
    data = F.col("data")
    before = F.col("before")
    operation = F.col("operation")
    date_key = business_date_key(feeds)
    needs_date_check = (operation == "UPDATE") & date_key.isNotNull()
    has_dates = F.map_contains_key(data, date_key) & F.map_contains_key(
        before, date_key
    )
    missing_table_reason = F.when(has_bad_encoding(), "bad_encoding").otherwise(
        "no_table"
    )
    return RoutingResult(
        target_table=feeds.lookup(lambda feed: feed.target_table, "string"),
        reason=(
            F.when(F.col("source_table").isNull(), missing_table_reason)
            .when(operation.isNull(), "no_operation")
            .when(needs_date_check & before.isNull(), "no_before_image")
            .when(needs_date_check & ~has_dates, "no_business_date")
        ),
        moved=F.when(
            needs_date_check & has_dates, ~_is_same_business_date(feeds)
        ).otherwise(False),
    )


def is_accepted() -> Column:
    """Return whether a routed envelope matches a feed and is not rejected."""
    return F.expr("target_table IS NOT NULL AND reason IS NULL")


def rejected_rows(routed: DataFrame) -> DataFrame:
    return routed.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def with_images(routed: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `cells`, and follow each business date change with a row that `cancels` the before image."""
    exploded = routed.selectExpr(
        "*", "explode(if(moved, array(false, true), array(false))) AS cancels"
    )
    return with_columns_computed_once(
        exploded, cells=cells_of(feeds, "if(cancels, before, data)")
    )


@built_once
def audit_values() -> tuple[Column, ...]:
    """Return the nine audit columns for the output of `with_images`, cast to strings."""
    is_deleted = F.col("cancels") | (F.col("operation") == "DELETE")
    source_columns = [
        "sequence_number",
        "byte_offset",
        "enqueued_time_utc",
        *HEADERS.values(),
    ]
    values = [is_deleted, *map(F.col, source_columns)]
    return tuple(
        value.cast("string").alias(name) for value, name in zip(values, AUDIT_COLUMNS)
    )


def apply_changes(
    captures: DataFrame, feeds: Feeds, *extra_columns: str | Column
) -> DataFrame:
    """Build image rows for all feeds: `target_table`, `cells`, audit columns and `extra_columns`."""
    if any(feed.business_date for feed in feeds):
        changes = read_changes(captures, feeds.tables)
    else:
        # Without a business date no rule uses the before image, so skip parsing it.
        changes = read_changes(captures, feeds.tables, images=DATA_ONLY)
        changes = changes.withColumn("before", F.lit(None).cast(MEMBERS))
    images = with_images(route_envelopes(changes, feeds).filter(is_accepted()), feeds)
    return images.select("target_table", "cells", *audit_values(), *extra_columns)


def to_table_layout(
    images: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Convert image rows to the target schema: one column per cell, then the audit columns."""
    cell_exprs = [
        f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    ]
    return images.selectExpr(*cell_exprs, *AUDIT_COLUMNS, *extra_columns)


def from_table_layout(table: DataFrame, target_table: str) -> DataFrame:
    """Convert a source-image table to image rows. Columns are matched by position, as on write."""
    columns = [f"CAST({quoted(name)} AS STRING)" for name in table.columns]
    data_exprs = columns[: -len(AUDIT_COLUMNS)]
    audit_exprs = columns[-len(AUDIT_COLUMNS) :]
    images = table.selectExpr(
        f"array({', '.join(data_exprs)}) AS cells",
        *(f"{value} AS {name}" for value, name in zip(audit_exprs, AUDIT_COLUMNS)),
    )
    return images.select(F.lit(target_table).alias("target_table"), "*")


@built_once
def column_keys(feeds: Feeds) -> Column:
    """Return the column names configured for each row's feed."""
    return feeds.lookup(lambda feed: feed.columns, "array<string>")


@built_once
def cells_of(feeds: Feeds, image: str = "data") -> Column:
    """Extract the cells configured for each row's feed from `image`, an SQL expression."""
    keys, members = column_keys(feeds), F.expr(image)
    max_columns = max((len(feed.columns) for feed in feeds), default=1)
    if max_columns > _MAX_UNROLLED_CELLS:
        return F.transform(keys, lambda key: cell(members, key))
    unrolled = F.array(
        *(cell(members, F.get(keys, index)) for index in range(max_columns))
    )
    return F.slice(unrolled, 1, F.array_size(keys))


@built_once
def business_date_key(feeds: Feeds) -> Column:
    return feeds.lookup(lambda feed: feed.business_date, "string")


@built_once
def row_key(feeds: Feeds) -> Column:
    """Return a change's row key: the value in `data` of its feed's first column."""
    return cell(F.col("data"), feeds.lookup(lambda feed: feed.columns[0], "string"))


def date_tokens(feeds: Feeds) -> Column:
    """Reparse the body to get the business date's JSON tokens from `data` and `before`."""
    key = feeds.lookup(
        lambda feed: json_tokens.of_string(feed.business_date or ""), "string"
    )
    return F.transform(_typed_images(), lambda image: image[key])


def _open(
    df: DataFrame, images: tuple[str, ...], typed: bool, exact: bool
) -> DataFrame:
    image_schemas = {"data": fields(TABLE_KEY)} | {
        _IMAGE_KEYS[name]: MEMBERS for name in images
    }
    schema = fields(message=fields(**image_schemas, headers=fields(*HEADERS)))
    message_columns, table_name_columns = _envelope_columns(images, typed, exact)
    parsed = (
        with_parsed_object(df, "_envelope", schema, typed)
        .withColumns(message_columns)
        .withColumns(table_name_columns)
    )
    columns_to_drop = ["_envelope"] if "data" in images else ["_envelope", "data"]
    return block_filter_pushdown(
        parsed.drop(*columns_to_drop), *images, *HEADERS.values(), *table_name_columns
    )


@built_once
def _envelope_columns(
    images: tuple[str, ...], typed: bool, exact: bool
) -> tuple[dict, dict]:
    message = F.col("_envelope.message")
    to_text = json_tokens.text if typed else lambda value: value
    message_columns = {
        "data": message["data"],
        **{
            name: _parse_image(message, _IMAGE_KEYS[name], exact and not typed)
            for name in images
        },
        **{name: to_text(message["headers"][key]) for key, name in HEADERS.items()},
    }
    has_token_keys = typed and "data" in images
    table = to_text(
        F.col("data")[json_tokens.of_string(TABLE_KEY) if has_token_keys else TABLE_KEY]
    )
    return message_columns, {"schema_table": table, "source_table": F.lower(table)}


def _parse_image(message: Column, key: str, normalize: bool) -> Column:
    """Extract a row image. If `normalize`, reparse with types when a value may be misformatted."""
    members = distinct_members(message[key])
    if not normalize:
        return members
    tokens = reparse_typed(fields(message=fields(**{key: MEMBERS})))["message"][key]
    tokens_by_name = F.transform_keys(
        bind(tokens, distinct_members), lambda name, _: json_tokens.text(name)
    )
    normalized = F.transform_values(
        tokens_by_name, lambda _, token: json_tokens.exact_text(token)
    )
    needs_reparse = json_tokens.may_need_normalization(
        F.concat_ws(" ", F.map_values(message[key]))
    )
    return F.when(needs_reparse, normalized).otherwise(members)


@built_once
def _typed_images() -> Column:
    message = reparse_typed(fields(message=fields(data=MEMBERS, beforeData=MEMBERS)))[
        "message"
    ]
    images = bind(message, lambda parsed: F.array(parsed["data"], parsed["beforeData"]))
    return F.transform(images, distinct_members)


def _is_same_business_date(feeds: Feeds) -> Column:
    """Compare both images' business dates as JSON values, reparsing only if types are ambiguous."""
    new_date, old_date = (
        F.col(image)[business_date_key(feeds)] for image in ("data", "before")
    )
    needs_types = json_tokens.is_type_ambiguous(
        new_date
    ) & json_tokens.is_type_ambiguous(old_date)
    tokens_match = bind(
        date_tokens(feeds), lambda pair: json_tokens.same_value(pair[0], pair[1])
    )
    return F.when(needs_types, tokens_match).otherwise(new_date.eqNullSafe(old_date))
