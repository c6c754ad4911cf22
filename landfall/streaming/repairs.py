"""Repair updates that lack a before image as soon as their predecessor arrives on the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.changes.repair import (
    REPAIRABLE_REASON,
    ROW_KEY_COLUMNS,
    get_sequenced_changes,
    build_repaired_images,
    with_predecessors,
)
from landfall.operators.changes import (
    HEADERS,
    open_envelopes,
    rejected_rows,
    route_envelopes,
)
from landfall.operators.joins import lookup
from landfall.plans.feeds import Feeds
from landfall.sinks.batches import BatchTable
from landfall.sinks.keyed import UpsertTable
from landfall.sinks.quarantine import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.sources.captures import MESSAGE_ID
from landfall.storage import Scratch
from landfall.streaming.runs import StreamRun

_IMAGE_DDL = "image struct<cells array<string>, business_date string>"
_HUB_AND_HEADER_COLUMNS = ["byte_offset", "enqueued_time_utc", *HEADERS.values()]


class RepairStore:
    """Stores repaired updates in `table`, alongside `<table>_history` and `<table>_quarantine`.

    The history table holds each row's changes and the updates that need a predecessor. A
    micro-batch recomputes predecessors only for those of its row keys that have such an update,
    repaired or not, so a better predecessor replaces an earlier repair however late it arrives.
    """

    def __init__(self, warehouse: Warehouse, table: str, feeds: Feeds):
        self._warehouse = warehouse
        self._feeds = feeds
        self._quarantine = f"{table}_quarantine"
        metadata_ddl = build_string_schema(_HUB_AND_HEADER_COLUMNS).toDDL()
        message_ddl = f"message struct<hub_partition bigint, sequence_number bigint, {metadata_ddl}>"
        candidate_ddl = f"precedence array<bigint>, {_IMAGE_DDL}"
        self._history = UpsertTable(
            warehouse,
            f"{table}_history",
            keys=f"source_table string, row_key string, change_sequence string, {message_ddl}",
            order=candidate_ddl,
            bucket_by=ROW_KEY_COLUMNS,
        )
        self._repairs = UpsertTable(
            warehouse,
            table,
            keys=f"source_table string, {message_ddl}",
            order=f"before struct<change_sequence string, {candidate_ddl}>, {_IMAGE_DDL}",
        )

    def start(self, captures: DataFrame, run: StreamRun) -> StreamingQuery:
        quarantine = BatchTable(self._warehouse, self._quarantine, QUARANTINE_SCHEMA)

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            with Scratch(self._warehouse.spark, "batch").collecting():
                routed = Scratch(self._warehouse.spark, "routed").hold(batch)
                quarantine.append(rejected_rows(routed).hint("rebalance"), batch_label)
                self._take_in(routed)

        return run.start(
            route_envelopes(open_envelopes(captures), self._feeds), write_batch
        )

    def read(self) -> DataFrame:
        """Return the image rows of all repaired updates."""
        target_table = self._feeds.lookup(lambda feed: feed.target_table, "string")
        return build_repaired_images(
            self._repairs.read(), target_table.alias("target_table")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows that are not yet repaired, with their rejection reasons."""
        repaired = (
            self._repairs.read().select("message.*").select(*MESSAGE_ID, "operation")
        )
        rejects = lookup(self._warehouse.read(self._quarantine), repaired, MESSAGE_ID)
        return rejects.filter("operation IS NULL").select(*QUARANTINE_COLUMNS)

    def _take_in(self, routed: DataFrame) -> None:
        """Upsert a batch into history and repairs. Idempotent, as each step takes a maximum."""
        changes = routed.filter("target_table IS NOT NULL AND operation IS NOT NULL")
        updates = get_sequenced_changes(
            changes.filter(F.col("reason") == REPAIRABLE_REASON), self._feeds
        )
        candidates = get_sequenced_changes(changes, self._feeds).drop("message")
        self._history.merge(updates.unionByName(candidates, allowMissingColumns=True))
        history_rows = self._history.rows_for(candidates, having=F.isnotnull("message"))
        self._repairs.merge(with_predecessors(history_rows))
