"""Read and write a message hub's archive of capture files."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.concurrency import run_concurrently
from landfall.functions.expressions import no_rows
from landfall.plans.slices import Hub, TimeSlice, translate_pattern, coalesce_slices
from landfall.sinks.publishing import publish_folders
from landfall.sizing import is_small
from landfall.sources.captures import CAPTURE_SCHEMA, hub_fields
from landfall.storage import Folder, Scratch, literal_glob

# The capture file fields used by the jobs; other fields are not read.
FILE_SCHEMA = (
    "SequenceNumber bigint, Offset string, EnqueuedTimeUtc string, Body binary"
)

# Spark 4 includes this reader, but only the spark-avro package registers its short name.
_AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

_PATH_LEVELS = 9


class CaptureArchive:
    """An archive of capture files at `root/namespace/entity/partition/YYYY/MM/DD/HH/MI/SS`.

    The last level may be a file, with or without an extension, or a folder of part files.
    `file_format` is avro (the hub's native format) or any other Spark format: parquet, orc, json.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "avro"):
        self._spark = spark
        self._root = Folder(spark, root)
        self._format = _AVRO_SOURCE if file_format == "avro" else file_format

    def read(self, hub: Hub, slices: Sequence[TimeSlice]) -> DataFrame:
        """Read capture rows for the given time slices without listing other slices' folders."""
        globs = [
            _to_glob(hub.folders(time_slice)) for time_slice in coalesce_slices(slices)
        ]
        matches = run_concurrently(
            self._spark, [partial(self._root.find, glob) for glob in globs]
        )
        folders = list(chain.from_iterable(matches))
        if not folders:
            return no_rows(self._spark, CAPTURE_SCHEMA)
        reader = self._spark.read.format(self._format).schema(FILE_SCHEMA)
        paths = [literal_glob(self._root.child(folder)) for folder in folders]
        return self._capture_rows(reader.load(paths, recursiveFileLookup=True))

    def stream(
        self, hub: Hub, files_per_batch: int = 1000, within: TimeSlice | None = None
    ) -> DataFrame:
        """Stream the hub's capture rows, picking up new and late-arriving files.

        Spark lists all files for each micro-batch and tracks those it has processed. To bound
        both costs, use `within` to run one stream per month or year.
        """
        reader = self._spark.readStream.format(self._format).schema(FILE_SCHEMA)
        records = reader.load(
            _to_glob(self._root.child(hub.folders(within) if within else hub.name)),
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            # By default, Spark ignores files more than a week older than the newest one.
            maxFileAge="36500d",
        )
        return self._capture_rows(records)

    def write(self, captures: DataFrame) -> None:
        """Write each capture row under its `capture_path`, for example to restore an archive.

        Spark always names partition folders `column=value`, so the executors rename them
        afterwards. Fails if a path already exists or points outside the archive.
        """
        records = captures.select(
            "capture_path", *hub_fields(), F.col("body").alias("Body")
        )
        if is_small(captures):
            # File creation dominates for small inputs, so parallelize it across all cores.
            cores = self._spark.sparkContext.defaultParallelism
            records = records.repartition(cores, "capture_path")
        else:
            # Split an oversized capture file across tasks, as part files in one folder.
            records = records.hint("rebalance", "capture_path")
        with Scratch(self._spark, "_staging", parent=self._root.path) as staging:
            records.write.partitionBy("capture_path").format(self._format).save(
                staging.path
            )
            publish_folders(captures.select("capture_path"), staging, self._root)

    def _capture_rows(self, records: DataFrame) -> DataFrame:
        uri = F.col("_metadata.file_path")
        root_prefix = self._root.address
        relative_path = F.substr(uri, F.instr(uri, root_prefix) + len(root_prefix))
        encoded_path = F.substring_index(relative_path, "/", _PATH_LEVELS)
        # A plus sign is literal in a URI path and must not be decoded as a space.
        decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return records.withColumn("file", decoded_path).select(
            F.col("SequenceNumber").alias("sequence_number"),
            F.split_part("file", F.lit("/"), F.lit(3))
            .try_cast("bigint")
            .alias("hub_partition"),
            F.col("Offset").alias("byte_offset"),
            F.col("EnqueuedTimeUtc").alias("enqueued_time_utc"),
            F.lit(None).cast("string").alias("message_key"),
            F.regexp_replace("file", r"\.[^/]*\z", "").alias("capture_path"),
            F.col("Body").alias("body"),
        )


def _to_glob(pattern: str) -> str:
    return translate_pattern(pattern, literal_glob, "*")
