"""Move staged partition directories to their final paths, in parallel on the executors."""

import re
from collections.abc import Iterator
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.storage import Folder

# Characters that Spark escapes as `%XX` in partition directory names.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def publish_folders(
    paths_df: DataFrame, staging_dir: Folder, target_dir: Folder
) -> None:
    """Move each `column=path` partition directory in `staging_dir` to `target_dir/path`.

    `paths_df` must contain only the partition column. Existing targets are never overwritten, and
    a retried task skips the directories it has already moved.
    """
    (column,), staging_uri, target_uri = (
        paths_df.columns,
        staging_dir.path,
        target_dir.path,
    )

    def move_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source_root), (_, target_root) = (
            FileSystem.from_uri(quote(uri, safe=":/@"))
            for uri in (staging_uri, target_uri)
        )
        for path in (path for batch in batches for path in batch[column].to_pylist()):
            if not path or ".." in path.split("/"):
                yield pa.record_batch({"path": [path or ""], "is_taken": [False]})
                continue
            escaped_path = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", path)
            source, target = (
                f"{source_root}/{column}={escaped_path}",
                f"{target_root}/{path}",
            )
            source_exists, target_exists = (
                info.type != FileType.NotFound
                for info in fs.get_file_info([source, target])
            )
            if not target_exists:
                fs.create_dir(dirname(target))
                fs.move(source, target)
            elif source_exists:
                yield pa.record_batch({"path": [path], "is_taken": [True]})

    num_tasks = paths_df.sparkSession.sparkContext.defaultParallelism
    errors_df = (
        paths_df.distinct()
        .repartition(num_tasks)
        .mapInArrow(move_dirs, "path string, is_taken boolean")
    )
    if first_error := errors_df.agg(F.min(F.struct("is_taken", "path"))).first()[0]:
        if first_error.is_taken:
            raise FileExistsError(target_dir.child(first_error.path))
        raise ValueError(f"path {first_error.path!r} leads out of the archive")
