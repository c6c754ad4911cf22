"""Folders on the cluster's shared file system, and scratch space for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_application_folders: dict[SparkContext, str] = {}
_collector: ContextVar[str | None] = ContextVar("collector", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = location.getFileSystem(hadoop_conf)
        self._location = self._file_system.makeQualified(location)
        self.path = self._location.toString().rstrip("/")

    @property
    def address(self) -> str:
        """The encoded authority and path, as they appear in the URI of every file in the folder."""
        uri = self._location.toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/") + "/"

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching a glob; empty if the folder does not exist."""
        glob = self._hadoop_path(f"{literal_glob(self.path)}/{pattern}")
        matches = self._file_system.globStatus(glob) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def touch(self, name: str) -> None:
        self.write(name, "")

    def write(self, name: str, text: str) -> None:
        with closing(
            self._file_system.create(self._hadoop_path(self.child(name)))
        ) as file:
            file.write(text.encode())

    def receive(self, source: str, name: str) -> None:
        """Move `source` to `name` inside this folder, failing if the destination exists."""
        destination = self._hadoop_path(self.child(name))
        if self._file_system.exists(destination):
            raise FileExistsError(self.child(name))
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._hadoop_path(source), destination):
            raise OSError(f"cannot move {source} to {self.child(name)}")


class Scratch(Folder):
    """A uniquely named temporary folder, the only kind of folder this library deletes.

    Unless `parent` is given, it is deleted no later than application exit.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        parent = parent or _collector.get() or _application_folder(spark)
        super().__init__(spark, f"{parent}/{unique_name(prefix)}")

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Nest this thread's new scratch folders under this one, and delete them all on exit."""
        token = _collector.set(self.path)
        try:
            yield
        finally:
            _collector.reset(token)
            self.remove()

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet in this folder and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def hold_measuring(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `df` like `hold`, collecting small aggregate metrics in the same job."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.hold(df.observe(observation, *metrics)), observation.get

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, `spark.checkpoint.dir`.

    It is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it is computed once and survives executor loss."""
    return Scratch(df.sparkSession, "step").hold(df)


def _application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context not in _application_folders:
        folder = Scratch(spark, "scratch", parent=shared_root(spark))
        folder.remove_at_exit()
        _application_folders[context] = folder.path
    return _application_folders[context]
