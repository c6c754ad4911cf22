"""Persistent journal of the capture files ingested by slice loads."""

from pyspark.sql import DataFrame

from landfall.plans.slices import TimeSlice
from landfall.sinks.warehouse import Warehouse

CHANGE_JOURNAL = "cdc_loaded_files"

_FILE_COLUMN = "capture_path"


class LoadJournal:
    """Tracks loaded files so a stream can resume from slice loads and slices can be rolled back."""

    def __init__(self, warehouse: Warehouse, table: str = CHANGE_JOURNAL):
        self._warehouse, self._table = warehouse, table

    def record(self, df: DataFrame) -> None:
        self._warehouse.append_by_name(self._table, df.select(_FILE_COLUMN).distinct())

    def forget(self, time_slice: TimeSlice) -> None:
        journal_df = self._warehouse.read(self._table)
        self._warehouse.save(
            self._table, journal_df.subtract(time_slice.rows_of(journal_df))
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the capture rows whose files are in the journal."""
        if not self._warehouse.exists(self._table):
            return df.limit(0)
        return df.join(self._warehouse.read(self._table), _FILE_COLUMN, "semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the capture rows whose files are not in the journal.

        The journal is first filtered to the files in `df` so Spark can broadcast it when small.
        """
        if not self._warehouse.exists(self._table):
            return df
        return df.join(
            self.listed(df.select(_FILE_COLUMN).distinct()), _FILE_COLUMN, "anti"
        )
