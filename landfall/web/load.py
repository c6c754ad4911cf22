"""The web job: flatten captured web events and append them to one event table.

Reloading a slice appends duplicate rows unless the load journal is enabled.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.errors import ColumnMismatch, RejectedRows
from landfall.functions.expressions import no_rows, quoted, with_columns_computed_once
from landfall.operators.events import (
    event_rows,
    is_readable,
    non_empty_text,
    expand_text_columns,
    get_unreadable_rows,
    with_texts,
    with_tokens,
)
from landfall.plans.slices import Hub, TimeSlice
from landfall.plans.web_columns import (
    DEFAULT_FILL_VALUE,
    RAW_MESSAGE,
    STANDARD_KEYS,
    keys_by_column,
)
from landfall.sinks.journal import LoadJournal
from landfall.sinks.quarantine import WEB_QUARANTINE
from landfall.sinks.warehouse import (
    Warehouse,
    validate_column_names,
    build_string_schema,
)
from landfall.sources.archive import CaptureArchive
from landfall.storage import Scratch
from landfall.web.inference import cast_text, infer_value_types, widen_table

EVENT_TABLE = "web_events"


@dataclass(frozen=True)
class EventLoadReport:
    rows_written: int = 0
    rows_rejected: int = 0

    @property
    def is_empty(self) -> bool:
        return not self.rows_written and not self.rows_rejected


class EventLoader:
    """Appends the given JSON keys of each event to `table` by column name, creating it if needed.

    In strict mode, unreadable rows raise `RejectedRows` before anything is written; otherwise they
    go to the quarantine table. Columns are strings unless `infer_types` is set, in which case types
    are inferred per slice and the table is widened if its existing types are too narrow.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str = EVENT_TABLE,
        json_keys: Iterable[str] = STANDARD_KEYS,
        fill: str | None = DEFAULT_FILL_VALUE,
        strict: bool = True,
        infer_types: bool = False,
        quarantine: str = WEB_QUARANTINE,
    ):
        self.warehouse = warehouse
        self.table = table
        self.columns = keys_by_column(json_keys)
        self._layout = build_string_schema([*self.columns, RAW_MESSAGE])
        self.fill = fill
        self.strict = strict
        self.infer_types = infer_types
        self.quarantine = quarantine

    def load(self, captures: DataFrame) -> EventLoadReport:
        if captures.isEmpty():
            return EventLoadReport()
        self.warehouse.recover(self.table)
        if self.warehouse.exists(self.table):
            validate_column_names(
                self.table, self.warehouse.schema(self.table).names, self._layout.names
            )
        return (
            self._load_typed(captures)
            if self.infer_types
            else self._load_text(captures)
        )

    def create_table(self) -> None:
        """Create the table with string columns if missing. An empty load does not create it."""
        self.warehouse.create(self.table, self._layout)

    def read(self) -> DataFrame:
        """Return the event table, or an empty DataFrame with its columns if it does not exist."""
        if self.warehouse.exists(self.table):
            return self.warehouse.read(self.table)
        return no_rows(self.warehouse.spark, self._layout.toDDL())

    def _load_text(self, captures: DataFrame) -> EventLoadReport:
        """Load string columns without caching or shuffling. Unreadable rows are counted during the
        write, so a non-strict load rereads its input only if there are rows to quarantine.
        """
        count_exprs = [
            F.count_if(is_readable()).alias("good"),
            F.count_if(~is_readable()).alias("bad"),
        ]
        if self.strict:
            self._admit(
                EventLoadReport(*with_texts(captures, []).agg(*count_exprs).first())
            )
        observation = Observation()
        parsed = with_texts(captures, self.columns.values()).observe(
            observation, *count_exprs
        )
        self.warehouse.append_by_name(
            self.table, event_rows(parsed, self.columns, self.fill)
        )
        return self._finish(
            EventLoadReport(observation.get["good"], observation.get["bad"]), captures
        )

    def _load_typed(self, captures: DataFrame) -> EventLoadReport:
        """Load typed columns, parsing once into a staging table used for inference and writing."""
        is_unreadable = F.isnull("tokens")
        with Scratch(self.warehouse.spark, "events") as scratch:
            staged, counts = scratch.hold_measuring(
                with_tokens(captures, self.columns.values()),
                rows_written=F.count("tokens"),
                rows_rejected=F.count_if(is_unreadable),
            )
            report = self._admit(EventLoadReport(**counts))
            inferred_types = infer_value_types(staged, list(self.columns))
            schema = widen_table(
                self.warehouse, self.table, self.columns, inferred_types, self.fill
            )
            parsed = with_columns_computed_once(
                staged, texts=F.transform("tokens", non_empty_text)
            )
            typed_columns = {
                f.name: cast_text(F.col(quoted(f.name)), f.dataType, self.fill)
                for f in schema
            }
            events = event_rows(parsed, self.columns, fill=None).withColumns(
                typed_columns
            )
            self.warehouse.append_by_name(self.table, events)
            return self._finish(report, staged.filter(is_unreadable))

    def _admit(self, report: EventLoadReport) -> EventLoadReport:
        if self.strict and report.rows_rejected:
            raise RejectedRows(
                report.rows_written + report.rows_rejected, report.rows_rejected
            )
        return report

    def _finish(self, report: EventLoadReport, captures: DataFrame) -> EventLoadReport:
        if report.rows_rejected:
            rejects = get_unreadable_rows(captures).hint("rebalance")
            self.warehouse.append_by_name(self.quarantine, rejects)
        return report


def event_journal(warehouse: Warehouse, table: str = EVENT_TABLE) -> LoadJournal:
    """Return the table's own load journal, since several tables may load the same files."""
    return LoadJournal(warehouse, f"{table}_loaded_files")


def load_events(
    spark: SparkSession,
    slice_text: str,
    depth: str,
    archive_root: str,
    namespace: str,
    entity: str,
    *,
    table: str = EVENT_TABLE,
    database: str | None = None,
    file_format: str = "avro",
    json_keys: Iterable[str] = STANDARD_KEYS,
    fill: str | None = DEFAULT_FILL_VALUE,
    strict: bool = True,
    infer_types: bool = False,
    journal: bool = False,
) -> EventLoadReport:
    """Run the web job for one slice of an archive. The hub name is used verbatim.

    With `journal`, only files missing from the table's journal are loaded and then recorded in it.
    Rerunning a slice then adds only late-arriving files, and a stream can take over at any time.
    """
    time_slice = TimeSlice.parse(slice_text, depth)
    hub = Hub(namespace, entity)
    loader = EventLoader(
        Warehouse(spark, database), table, json_keys, fill, strict, infer_types
    )
    captures = CaptureArchive(spark, archive_root, file_format).read(hub, [time_slice])
    if not journal:
        return loader.load(captures)
    load_journal = event_journal(loader.warehouse, table)
    new_captures = load_journal.unlisted(captures)
    report = loader.load(new_captures)
    if not report.is_empty:
        load_journal.record(new_captures)
    return report


def backfill_columns(
    warehouse: Warehouse,
    table: str,
    json_keys: Iterable[str],
    fill: str | None = DEFAULT_FILL_VALUE,
    keep_old: bool = True,
) -> str | None:
    """Add columns to an event table from its own raw messages, without reading the archive.

    Returns the name of the backup table, if one is kept (see `Warehouse.rebuild`).
    """
    columns = keys_by_column(json_keys)

    def add_columns(events: DataFrame) -> DataFrame:
        existing_columns = set(map(str.lower, columns)) & set(
            map(str.lower, events.columns)
        )
        if existing_columns:
            raise ColumnMismatch(
                f"{table} has the columns {sorted(existing_columns)} already"
            )
        messages = events.select(
            F.struct("*").alias("event"), F.col(RAW_MESSAGE).alias("body")
        )
        return expand_text_columns(
            with_texts(messages, columns.values()), columns, fill, ["event.*"]
        )

    return warehouse.rebuild(table, add_columns, keep_old)
