"""Shared streaming utilities: query startup, micro-batch labelling and deduplication."""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.session import session_settings

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """A streaming query's checkpoint location and trigger `interval`, such as `5 minutes`.

    Without an interval, the query processes the available files and stops. `state_partitions`
    defaults to the session's shuffle partition count and is fixed when the query first starts.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a unique label that is stable on retry."""
        spark = stream.sparkSession

        def write_labelled_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_labelled_batch)
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with _START_LOCK, session_settings(spark, self._settings(spark)):
            return writer.start(checkpointLocation=self.checkpoint)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the query's settings, using RocksDB unless the session sets a state store."""
        settings = (
            {}
            if spark.conf.get(_STATE_PROVIDER, None)
            else dict(_ROCKSDB_STATE_SETTINGS)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, no matter how late the duplicates arrive.

    Stateful deduplication has no map-side aggregation, so all duplicates of a row would be
    shuffled to one task. To limit skew, each Arrow batch is first deduplicated statelessly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "#", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("#", "min")])
            yield batch.take(first_indices["#_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
