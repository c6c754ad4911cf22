"""Repair and migrate source-image tables by rebuilding them (see `Warehouse.rebuild`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.errors import ColumnMismatch
from landfall.functions.cells import NOT_IN_SOURCE, has_value
from landfall.functions.expressions import quoted
from landfall.operators.changes import from_table_layout, to_table_layout
from landfall.operators.logs import as_log, log_position
from landfall.plans.feeds import AUDIT_COLUMNS, Feed
from landfall.sinks.warehouse import Warehouse


def count_copies(table: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add `copies`, the number of times each row of `table` occurs in its previous version."""
    row_struct = F.struct(*map(quoted, table.columns)).alias("row")
    row_counts = previous_df.groupBy(row_struct).agg(F.count("*").alias("copies"))
    return (
        table.select(row_struct)
        .join(row_counts, "row", "left")
        .select("row.*", "copies")
    )


def deduplicate_table(
    warehouse: Warehouse, table: str, keep_old: bool = True
) -> str | None:
    """Remove exact duplicate rows, such as those left by rerunning a slice."""
    return warehouse.rebuild(table, DataFrame.distinct, keep_old)


def compact_log(warehouse: Warehouse, feed: Feed, keep_old: bool = True) -> str | None:
    """Drop a target table's superseded rows, so that current-state reads no longer scan them.

    The latest row per key and business date is retained even if it is a tombstone, because it must
    still supersede older, late-arriving changes. Rows without a key supersede nothing and are all
    retained.
    """

    def compact(table: DataFrame) -> DataFrame:
        images = from_table_layout(table, feed.target_table)
        date_cols = [feed.cell(feed.business_date)] if feed.business_date else []
        audit_struct = F.struct(*AUDIT_COLUMNS).alias("audit")
        latest_rows = (
            as_log(images, *AUDIT_COLUMNS)
            .groupBy("row_key", *date_cols)
            .agg(F.max(log_position(audit_struct)).alias("last"))
            .select("last.cells", "last.audit.*")
        )
        keyless_rows = images.filter(~has_value(F.col("cells")[0])).drop("target_table")
        compacted = to_table_layout(latest_rows.unionByName(keyless_rows), feed.columns)
        return warehouse.align(feed.target_table, compacted)

    return warehouse.rebuild(feed.target_table, compact, keep_old)


def add_column(
    warehouse: Warehouse, table: str, column: str, keep_old: bool = True
) -> str | None:
    """Add a new feed column to a target table, backfilling existing rows with `NOT_IN_SOURCE`.

    Targets are written by position, so the column must be inserted before the audit columns,
    which `ALTER TABLE ADD COLUMNS` cannot do for a file-based table.
    """

    def insert_column(df: DataFrame) -> DataFrame:
        names = [name.lower() for name in df.columns]
        first_audit_col = AUDIT_COLUMNS[0].lower()
        if column.lower() in names or first_audit_col not in names:
            raise ColumnMismatch(
                f"{table} must have {first_audit_col} and must not have {column} yet"
            )
        columns = [F.col(quoted(name)) for name in df.columns]
        columns.insert(names.index(first_audit_col), F.lit(NOT_IN_SOURCE).alias(column))
        return df.select(columns)

    return warehouse.rebuild(table, insert_column, keep_old)
