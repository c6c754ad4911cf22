"""Reports on the business dates and column values changed by updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.changes import (
    business_date_key,
    column_keys,
    read_changes,
    route_envelopes,
    row_key,
)
from landfall.plans.feeds import Feeds
from landfall.sources.captures import MESSAGE_ID


def find_business_date_changes(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Return one row per update message that changes its row's business date."""
    dated_feeds = Feeds(feed for feed in feeds if feed.business_date)
    date_key = business_date_key(dated_feeds)
    date_changes = route_envelopes(
        read_changes(captures, dated_feeds.tables, "UPDATE"), dated_feeds
    ).filter("moved")
    return date_changes.select(
        *MESSAGE_ID,
        "source_table",
        row_key(dated_feeds).alias("row_key"),
        F.col("before")[date_key].alias("old_date"),
        F.col("data")[date_key].alias("new_date"),
        "change_sequence",
    ).distinct()


def find_changed_columns(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Return one row per update message and configured column whose text value changed.

    Only columns present in both images are compared.
    """
    column_name = F.col("column_name")
    old_value = F.col("before")[column_name]
    new_value = F.col("data")[column_name]
    is_in_both = F.map_contains_key("before", column_name) & F.map_contains_key(
        "data", column_name
    )
    return (
        read_changes(captures, feeds.tables, "UPDATE")
        .withColumn("column_name", F.explode(column_keys(feeds)))
        .filter(~old_value.eqNullSafe(new_value) & is_in_both)
        .select(
            *MESSAGE_ID,
            "source_table",
            row_key(feeds).alias("row_key"),
            column_name,
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .distinct()
    )
