"""Append streaming micro-batches to a regular table with exactly-once semantics."""

from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.sinks.warehouse import Warehouse, partition_values
from landfall.storage import Folder, Scratch

# The leading underscore hides this directory from table readers.
_STAGING = "_batches"
_COMMIT_MARKER = "_WHOLE"
_LAST_BATCH_PROPERTY = "landfall.last_batch"


class BatchTable:
    """Sink that stages each batch, writes a commit marker, then moves its files into the table.

    A retried batch finds its commit marker and moves only the remaining files. Once all files are
    moved, a table property records the batch instead. The table therefore needs no batch ID column
    or partition, and can be loaded by slice, compacted or rebuilt while the stream is stopped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        """Open the table, creating it from `schema` and `partition_by` only if it is missing."""
        warehouse.create(name, schema.toNullable(), partition_by)
        self._warehouse, self._name = warehouse, name
        self.partition_by = warehouse.partition_columns(name)
        self._folder = warehouse.folder(name)
        self._published_before = warehouse.properties(name).get(_LAST_BATCH_PROPERTY)

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append by column name. If the batch was already committed, skip `df` and return False."""
        spark = self._warehouse.spark
        staging_path = self._folder.child(_STAGING)
        if batch_id == self._published_before:
            return False
        if commit_markers := self._folder.find(
            f"{_STAGING}/{batch_id}_*/{_COMMIT_MARKER}"
        ):
            self._publish(
                Folder(spark, self._folder.child(dirname(commit_markers[0]))), batch_id
            )
            return False
        batch_dir = Scratch(spark, batch_id, parent=staging_path)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        self._warehouse.write_aside(self._name, df, batch_dir.path)
        batch_dir.touch(_COMMIT_MARKER)
        self._publish(batch_dir, batch_id)
        batch_dir.remove()
        return True

    def _publish(self, batch_dir: Folder, batch_id: str) -> None:
        files = batch_dir.find("*/" * len(self.partition_by) + "part-*")
        partition_dirs = filter(None, set(map(dirname, files)))
        self._warehouse.add_partitions(
            self._name, map(partition_values, partition_dirs)
        )
        for file in files:
            self._folder.receive(batch_dir.child(file), file)
        self._warehouse.set_properties(self._name, {_LAST_BATCH_PROPERTY: batch_id})
