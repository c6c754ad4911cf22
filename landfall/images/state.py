"""Reconstruct the current or point-in-time state of a source table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import block_filter_pushdown
from landfall.functions.times import commit_time, enqueue_time
from landfall.operators.logs import (
    LOG_ORDER,
    as_log,
    cells_as_of,
    last_rows,
    log_position,
)
from landfall.plans.feeds import Feed
from landfall.sinks.keyed import UpsertTable
from landfall.sinks.warehouse import Warehouse


def rows_by_business_date(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the live row per key and business date. A cancellation removes the old date's row."""
    current_df = last_rows(log_df, feed.cell(feed.business_date).alias("date")).filter(
        "is_live"
    )
    return current_df.select(*feed.named_cells(), "change_sequence")


def rows_as_of(log_df: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return the source snapshot at `as_of`; `arrived_late` flags rows not yet enqueued by then."""
    was_captured = ~(enqueue_time() > as_of).eqNullSafe(True)
    latest_df = (
        block_filter_pushdown(log_df, "commit_time")
        .filter(F.col("commit_time") <= as_of)
        .groupBy("row_key")
        .agg(F.max(log_position(was_captured.alias("was_captured"))).alias("last"))
        .select("last.*")
    )
    return latest_df.filter("is_live").select(
        *feed.named_cells(),
        "change_sequence",
        commit_time().alias("commit_time"),
        (~F.col("was_captured")).alias("arrived_late"),
    )


def net_changes(log_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one insert, update or delete per key whose state differs between `start` and `end`."""
    old, new = F.col("old_cells"), F.col("new_cells")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        log_df.groupBy("target_table", "row_key")
        .agg(cells_as_of(start).alias("old_cells"), cells_as_of(end).alias("new_cells"))
        .filter(~old.eqNullSafe(new))
        .select("target_table", "row_key", change_type.alias("net_change"), old, new)
    )


class CurrentRows:
    """A persisted table holding the latest row for each key of a feed.

    Deleted keys are kept as tombstones so that an older, late-arriving change cannot restore them.
    """

    def __init__(self, warehouse: Warehouse, table: str, feed: Feed):
        self.feed = feed
        order_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in LOG_ORDER.items()
        )
        self.last_rows = UpsertTable(warehouse, table, "row_key string", order_schema)

    def merge(self, *image_dfs: DataFrame) -> None:
        """Upsert each batch of row images. Merging is idempotent and order-independent."""
        self.last_rows.merge(*map(as_log, image_dfs))

    def read(self) -> DataFrame:
        live_df = self.last_rows.read().filter("is_live")
        return live_df.select(*self.feed.named_cells(), "change_sequence")
