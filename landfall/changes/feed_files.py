"""Validate a table of feed config files using the rules `Feeds.parse` applies to a single file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.json_objects import (
    elements,
    fields,
    is_json,
    parse_by_level,
    with_parsed_object,
)
from landfall.plans.feeds import (
    AUDIT_COLUMNS,
    COLUMN_NAME,
    COLUMNS,
    DATE_MAY_MOVE,
    FEED,
    FEED_LIST,
    IS_BUSINESS_DATE,
    SOURCE,
    TARGET,
    WHOLE_FILE,
)

FILE_SCHEMA = f"""
    {FEED_LIST} array<struct<{FEED}: struct<
        {SOURCE}: string,
        {TARGET}: string,
        {DATE_MAY_MOVE}: boolean,
        {COLUMNS}: array<struct<{COLUMN_NAME}: string, {IS_BUSINESS_DATE}: boolean>>>>>
"""


def describe_feeds(files: DataFrame) -> DataFrame:
    """Return each feed's target columns, business date and `is_used` flag. Assumes valid files."""
    entries = F.from_json("file_text", FILE_SCHEMA)[FEED_LIST][FEED]
    feed = F.col("feed")
    business_date_col = F.get(
        F.filter(feed[COLUMNS], lambda column: column[IS_BUSINESS_DATE]), 0
    )
    feeds_df = files.select(
        "file_name", F.posexplode(entries).alias("feed_no", "feed")
    ).select(
        "file_name",
        F.col("feed_no").cast("bigint"),
        F.lower(feed[SOURCE]).alias("source_table"),
        feed[TARGET].alias("target_table"),
        F.concat(feed[COLUMNS][COLUMN_NAME], F.lit(list(AUDIT_COLUMNS))).alias(
            "column_names"
        ),
        F.when(feed[DATE_MAY_MOVE], business_date_col[COLUMN_NAME]).alias(
            "business_date"
        ),
    )
    first_feed_no = F.min("feed_no").over(
        Window.partitionBy("file_name", "source_table")
    )
    return feeds_df.withColumn("is_used", F.col("feed_no") == first_feed_no)


def validate_feed_files(files: DataFrame) -> DataFrame:
    """Return one row per file, feed and validation error, so all errors can be fixed at once."""
    feed, columns = F.col("feed"), F.col("columns")
    mutable_date_flag = feed[DATE_MAY_MOVE]
    column_names = F.transform(columns, lambda column: _name(column[COLUMN_NAME]))
    has_business_date = F.array_contains(columns[IS_BUSINESS_DATE], "true").eqNullSafe(
        True
    )
    target_cols = F.transform(
        F.concat(F.array_compact(column_names), F.lit(list(AUDIT_COLUMNS))), F.lower
    )
    checks = {
        "no_source": _name(feed[SOURCE]).isNull(),
        "no_target": _name(feed[TARGET]).isNull(),
        "bad_flag": json_tokens.json_type(mutable_date_flag) != "boolean",
        "no_business_date": (mutable_date_flag == "true") & ~has_business_date,
        "bad_columns": F.get(column_names, 0).isNull()
        | F.exists(column_names, F.isnull),
        "repeated_column": F.size(F.array_distinct(target_cols)) < F.size(target_cols),
    }
    problems = (
        F.when(~F.col("is_json"), F.lit(["bad_json"]))
        .when(~F.col("has_list"), F.lit(["no_feed_list"]))
        .when(F.col("position").isNull(), None)
        .when(feed.isNull(), F.lit(["no_feed"]))
        .otherwise(
            F.array_compact(
                F.array(*(F.when(failed, name) for name, failed in checks.items()))
            )
        )
    )
    feed_no = F.coalesce("position", F.lit(WHOLE_FILE)).cast("bigint")
    return _parse_feed_entries(files).select(
        "file_name", feed_no.alias("feed_no"), F.explode(problems).alias("problem")
    )


def _parse_feed_entries(files: DataFrame) -> DataFrame:
    """Return one row per entry, or per file with none. Values stay JSON tokens for type checks."""
    parsed_files = with_columns_computed_once(
        with_parsed_object(
            files, "file", fields(FEED_LIST), typed=True, body="file_text"
        ),
        is_json=is_json("file_text"),
        entries=elements(F.col("file")[FEED_LIST]),
    ).withColumn("has_list", F.col("entries").isNotNull())
    entries = parsed_files.select(
        "file_name",
        "is_json",
        "has_list",
        F.posexplode_outer("entries").alias("position", "entry"),
    )
    feed_schema = fields(SOURCE, TARGET, DATE_MAY_MOVE, COLUMNS)
    column_schema = fields(COLUMN_NAME, IS_BUSINESS_DATE)
    feed = parse_by_level(F.col("entry"), fields(**{FEED: feed_schema}), typed=True)[
        FEED
    ]
    columns = F.transform(
        elements(F.col("feed")[COLUMNS]),
        lambda column: parse_by_level(column, column_schema, typed=True),
    )
    return with_columns_computed_once(
        with_columns_computed_once(entries, feed=feed), columns=columns
    )


def _name(token: Column) -> Column:
    """Return the text of a non-empty JSON string token, or null for any other value."""
    return F.when(token.like(" _%"), json_tokens.text(token))
