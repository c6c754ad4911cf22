"""Persistent progress tracking for multi-slice runs."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from landfall.plans.slices import TimeSlice
from landfall.storage import Folder

STARTED, FINISHED = "started", "finished"

_SLICE_COMPLETE = "COMPLETE"


class Ledger:
    """Tracks progress with an empty marker file per slice, table and stage, for atomic updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def record(self, time_slice: TimeSlice, table: str, stage: str) -> None:
        self._folder.touch(
            f"{_slice_label(time_slice)}/{stage}-{quote(table, safe='')}"
        )

    def tables(self, time_slice: TimeSlice, stage: str) -> set[str]:
        """Return the tables whose write for this slice has reached `stage`."""
        prefix = f"{_slice_label(time_slice)}/{stage}-"
        return {
            unquote(marker.removeprefix(prefix))
            for marker in self._folder.find(f"{prefix}*")
        }

    def record_complete(self, time_slice: TimeSlice) -> None:
        self._folder.touch(f"{_slice_label(time_slice)}/{_SLICE_COMPLETE}")

    def is_complete(self, time_slice: TimeSlice) -> bool:
        return bool(self._folder.find(f"{_slice_label(time_slice)}/{_SLICE_COMPLETE}"))


def _slice_label(time_slice: TimeSlice) -> str:
    return time_slice.folder.replace("/", "-")
