"""Replay a capture table as a file stream, stopping and restarting the query partway through."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.concurrency import run_concurrently
from landfall.sizing import task_count
from landfall.sources.captures import CAPTURE_SCHEMA, repartition_for_parsing
from landfall.storage import Scratch
from landfall.streaming.runs import StreamRun

# The deliveries added to the source directory before each start of the query.
_DELIVERY_SCHEDULE = ((0, 1), (2,))
_DELIVERY_COUNT = 3

_MAX_BATCH_FILES_PER_CORE = 4


class _ReplaySource:
    """A file stream source that receives a table's rows in out-of-order deliveries."""

    def __init__(self, captures: DataFrame):
        spark = captures.sparkSession
        self._waiting = Scratch(spark, "deliveries")
        self._arrived = Scratch(spark, "inbox")
        delivery_col = F.pmod(F.xxhash64("capture_path"), F.lit(_DELIVERY_COUNT))
        repartitioned = repartition_for_parsing(captures)

        def write_delivery(delivery_id: int) -> None:
            repartitioned.filter(delivery_col == delivery_id).write.parquet(
                self._waiting.child(f"delivery={delivery_id}")
            )

        # Write each delivery separately: `partitionBy` would sort all message bodies in each task.
        delivery_ids = captures.agg(F.collect_set(delivery_col)).first()[0]
        run_concurrently(
            spark,
            [partial(write_delivery, delivery_id) for delivery_id in delivery_ids],
        )
        self._arrived.create()
        files_per_batch = min(
            len(self._waiting.find("delivery=0/*.parquet")) or 1,
            spark.sparkContext.defaultParallelism * _MAX_BATCH_FILES_PER_CORE,
        )
        self.stream = spark.readStream.schema(CAPTURE_SCHEMA).load(
            self._arrived.path,
            format="parquet",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )

    def deliver(self, delivery_id: int) -> None:
        for folder in self._waiting.find(f"delivery={delivery_id}"):
            self._arrived.receive(self._waiting.child(folder), str(delivery_id))

    def remove(self) -> None:
        self._waiting.remove()
        self._arrived.remove()


def replay(start_query: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Stream all rows of `tables` through `start_query(*streams, run=...)` in several batches.

    The query stops before the last delivery and restarts from its checkpoint.
    """
    spark = tables[0].sparkSession
    sources = run_concurrently(
        spark, [partial(_ReplaySource, table) for table in tables]
    )
    checkpoint = Scratch(spark, "stream_checkpoint").path
    run = StreamRun(
        checkpoint, state_partitions=task_count(*tables, task_bytes=1 << 20)
    )
    try:
        for delivery_ids in _DELIVERY_SCHEDULE:
            for source in sources:
                for delivery_id in delivery_ids:
                    source.deliver(delivery_id)
            start_query(
                *(source.stream for source in sources), run=run
            ).awaitTermination()
    finally:
        for source in sources:
            source.remove()
