"""Parse captured web messages, each a flat JSON object, into event table rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions import json_tokens
from landfall.functions.expressions import (
    built_once,
    quoted,
    with_columns_computed_once,
)
from landfall.functions.json_objects import (
    MEMBERS,
    distinct_members,
    fields,
    is_json,
    reparse_typed,
    with_parsed_object,
)
from landfall.plans.web_columns import (
    DEFAULT_FILL_VALUE,
    RAW_MESSAGE,
    STANDARD_KEYS,
    keys_by_column,
)
from landfall.sinks.quarantine import QUARANTINE_COLUMNS
from landfall.sources.captures import has_bad_encoding, repartition_for_parsing

STANDARD_COLUMNS = keys_by_column(STANDARD_KEYS)

_LONGEST_EMPTY_VALUE = max(map(len, json_tokens.EMPTY_VALUES))

# Sentinel for a value whose text is only correct if it was a JSON string. It cannot collide with
# real data, because empty strings are treated as missing.
_AMBIGUOUS_MARKER = ""


def flatten(
    captures: DataFrame,
    json_keys: Iterable[str] = STANDARD_KEYS,
    fill: str | None = DEFAULT_FILL_VALUE,
) -> DataFrame:
    """Flatten each parseable capture row into one string column per key, plus the raw message.

    Missing keys, null, "", any zero, false, [] and {} are all replaced with `fill`.
    """
    columns = keys_by_column(json_keys)
    return event_rows(with_texts(captures, columns.values()), columns, fill)


def read_events(captures: DataFrame, *columns: str) -> DataFrame:
    """Return the parseable capture rows with the given standard event columns added."""
    valid_df = with_texts(
        captures, [STANDARD_COLUMNS[name] for name in columns]
    ).filter(is_readable())
    return expand_text_columns(
        valid_df, columns, before=[quoted(name) for name in captures.columns]
    )


def fill_to_null(column: str) -> Column:
    """Replace the default fill value with null in a standard column."""
    return F.nullif(F.col(column), F.lit(DEFAULT_FILL_VALUE))


def get_unreadable_rows(captures: DataFrame) -> DataFrame:
    """Return the unparseable capture rows and their rejection reasons in the quarantine schema."""
    parsed = with_parsed_object(repartition_for_parsing(captures), "_event", fields())
    with_reason = with_columns_computed_once(parsed, reason=_reject_reason())
    return with_reason.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def with_texts(df: DataFrame, json_keys: Iterable[str]) -> DataFrame:
    """Add `texts`, an array with each key's value as a string, or null if missing or empty.

    `json_keys` must be distinct, and the parser skips all other keys. The array itself is null for
    an unparseable row. The number 0 counts as empty but the string "0" does not, so a body that
    may contain such a string is reparsed with types.
    """
    schema = fields(*json_keys)
    untyped_texts, typed_event, texts = _text_extraction_steps(schema)
    parsed = with_parsed_object(repartition_for_parsing(df), "_event", schema)
    parsed = parsed.withColumn("texts", untyped_texts).withColumn("_event", typed_event)
    return with_columns_computed_once(parsed, texts=texts).drop("_event")


def is_readable() -> Column:
    return F.isnotnull("texts")


def expand_text_columns(
    df: DataFrame,
    names: Iterable[str],
    fill: str | None = DEFAULT_FILL_VALUE,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Expand `texts` into named columns, replacing nulls with `fill`.

    The new columns are selected between the SQL expressions `before` and `after`.
    """
    columns = [
        f"coalesce(texts[{index}], _fill) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    return df.withColumn("_fill", F.lit(fill)).selectExpr(*before, *columns, *after)


def event_rows(
    df: DataFrame, names: Iterable[str], fill: str | None = DEFAULT_FILL_VALUE
) -> DataFrame:
    """Convert the parseable rows from `with_texts` to the event table schema."""
    raw_message = f"CAST(body AS STRING) AS {RAW_MESSAGE}"
    return expand_text_columns(
        df.filter(is_readable()), names, fill, after=[raw_message]
    )


def with_tokens(df: DataFrame, json_keys: Iterable[str]) -> DataFrame:
    """Add `tokens`: the JSON tokens for the given distinct keys, or null for an unparseable row."""
    parsed = with_parsed_object(
        repartition_for_parsing(df), "_event", fields(*json_keys), typed=True
    )
    return with_columns_computed_once(parsed, tokens=_event_values()).drop("_event")


def with_members(captures: DataFrame) -> DataFrame:
    """Add `members`, a map of all top-level keys and values as tokens, and drop unparseable rows."""
    parsed = with_parsed_object(
        repartition_for_parsing(captures), "members", MEMBERS, typed=True
    )
    return with_columns_computed_once(
        parsed, members=distinct_members(F.col("members"))
    ).dropna(subset="members")


def non_empty_text(token: Column) -> Column:
    text = json_tokens.text(token)
    normalized = F.when(
        json_tokens.may_need_normalization(token), json_tokens.exact_text(token)
    )
    return F.when(~json_tokens.is_empty(token), normalized.otherwise(text))


@built_once
def _text_extraction_steps(shape: StructType) -> tuple[Column, Column, Column]:
    return (
        F.transform(_event_values(), _null_if_empty),
        F.when(F.array_contains("texts", _AMBIGUOUS_MARKER), reparse_typed(shape)),
        F.coalesce(F.transform(_event_values(), non_empty_text), "texts"),
    )


def _null_if_empty(text: Column) -> Column:
    body = F.col("body").cast("string")
    quote = F.lit('"')
    # The first search is faster, because the value's first character is rarer than a quote.
    is_quoted = body.contains(F.concat(text, quote)) & body.contains(
        F.concat(quote, text, quote)
    )
    may_be_string = is_quoted | body.contains("\\u")
    text_or_marker = F.when(
        json_tokens.may_need_normalization(text), _AMBIGUOUS_MARKER
    ).otherwise(text)
    return (
        F.when(F.octet_length(text) > _LONGEST_EMPTY_VALUE, text_or_marker)
        .when(
            text.isin(*json_tokens.EMPTY_VALUES),
            F.when(may_be_string, _AMBIGUOUS_MARKER),
        )
        .when(text != "", text)
    )


@built_once
def _reject_reason() -> Column:
    return (
        F.when(F.isnotnull("_event"), None)
        .when(F.isnull("body"), "null_body")
        .when(has_bad_encoding(), "bad_encoding")
        .when(is_json(), "not_object")
        .otherwise("bad_json")
    )


def _event_values() -> Column:
    return F.expr("if(_event IS NULL, NULL, CAST(array(_event.*) AS ARRAY<STRING>))")
