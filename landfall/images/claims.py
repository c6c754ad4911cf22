"""Typed claim columns, and current claims partitioned by service month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.cells import as_amount, as_date, as_integer, has_value, total
from landfall.images.state import CurrentRows
from landfall.operators.logs import as_log, last_rows, log_position
from landfall.plans.feeds import Feed
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.storage import Scratch

UNKNOWN_MONTH = "unknown"

_MONTH = "service_month"
_CONVERSIONS = {
    "CLAIM_ID": as_integer,
    "POLICY_ID": as_integer,
    "PROVIDER_ID": as_integer,
    "SERVICE_DATE": as_date,
    "AMOUNT": as_amount,
}


def cast_claim_columns(images: DataFrame, claim_feed: Feed) -> DataFrame:
    """Cast claim image columns. Failed casts become null and are listed in `failed_columns`."""
    casts = {
        name.lower(): convert(claim_feed.cell(name))
        for name, convert in _CONVERSIONS.items()
    }
    cast_failures = [
        F.when(
            has_value(claim_feed.cell(name)) & F.col(name.lower()).isNull(),
            name.lower(),
        )
        for name in _CONVERSIONS
    ]
    return images.withColumns(casts).select(
        *casts,
        (F.col("isDeleted") == "true").alias("is_deleted"),
        F.col("audit_msg_changeSequence").alias("change_sequence"),
        F.array_compact(F.array(*cast_failures)).alias("failed_columns"),
    )


class ClaimsByMonth:
    """A table of current claims, partitioned by service month.

    A second table, `<table>_index`, stores the latest row per claim, including tombstones. It
    identifies new changes and each claim's previous month, so only affected partitions are
    rewritten.
    """

    def __init__(self, warehouse: Warehouse, table: str, claim_feed: Feed):
        self._warehouse = warehouse
        self._table = table
        self._claim = claim_feed
        self._index = CurrentRows(warehouse, f"{table}_index", claim_feed).last_rows
        warehouse.create(
            table,
            build_string_schema([*map(str.lower, claim_feed.columns), _MONTH]),
            [_MONTH],
        )

    def merge(self, images: DataFrame) -> set[str]:
        """Merge claim image rows and return the months whose partitions were rewritten or dropped.

        The index is updated last, so a partially failed merge is safe to retry.
        """
        has_changed = ~F.col("old_cells").eqNullSafe(F.col("new_cells"))
        spark = self._warehouse.spark
        with Scratch(spark, "claims") as claims_scratch, Scratch(
            spark, "claim_news"
        ) as updates_scratch:
            updates, metrics = updates_scratch.hold_measuring(
                self._news(claims_scratch.hold(last_rows(as_log(images)))),
                left=F.collect_set(F.when(has_changed, self._month("old_cells"))),
                entered=F.collect_set(F.when(has_changed, self._month("new_cells"))),
            )
            old_months = set(metrics["left"])
            new_months = set(metrics["entered"])
            if old_months or new_months:
                self._refile(updates.filter(has_changed), old_months, new_months)
            self._index.merge(updates)
        return old_months | new_months

    def read(self) -> DataFrame:
        return self._warehouse.read(self._table)

    def totals(self) -> DataFrame:
        total_amount = total(as_amount(F.col("amount")))
        by_month = self.read().groupBy(_MONTH)
        return by_month.agg(
            F.count("*").alias("claim_count"), total_amount.alias("total_amount")
        )

    def _news(self, latest_rows: DataFrame) -> DataFrame:
        """Return rows that are unindexed or newer than the index, with their old and new state."""
        state = F.when(F.col("is_live"), F.col("cells"))
        indexed_rows = self._index.rows_for(latest_rows).select(
            "row_key", log_position().alias("known"), state.alias("old_cells")
        )
        return (
            latest_rows.withColumn("new_cells", state)
            .join(indexed_rows, "row_key", "left")
            .filter(F.col("known").isNull() | (log_position() > F.col("known")))
            .drop("known")
        )

    def _refile(
        self, changes: DataFrame, old_months: set[str], new_months: set[str]
    ) -> None:
        """Rewrite the old and new partitions of the changed claims, dropping any left empty."""
        join_key = self._claim.columns[0].lower()
        existing = self.read().filter(F.col(_MONTH).isin(old_months | new_months))
        unchanged = existing.join(
            changes.select(F.col("row_key").alias(join_key)), join_key, "anti"
        )
        upserts = changes.filter("is_live").select(
            *self._claim.named_cells(), self._month("cells").alias(_MONTH)
        )
        empty_months = old_months - new_months
        if empty_months:
            remaining = unchanged.filter(F.col(_MONTH).isin(empty_months))
            empty_months -= set(remaining.agg(F.collect_set(_MONTH)).first()[0])
        claims = unchanged.unionByName(upserts).hint("rebalance", _MONTH)
        self._warehouse.replace_partitions(self._table, claims)
        self._warehouse.drop_partitions(
            self._table, [{_MONTH: month} for month in empty_months]
        )

    def _month(self, cells_col: str) -> Column:
        date_text = self._claim.cell(self._claim.business_date, cells_col)
        return F.when(as_date(date_text).isNotNull(), F.left(date_text, F.lit(7))).when(
            F.col(cells_col).isNotNull(), UNKNOWN_MONTH
        )
