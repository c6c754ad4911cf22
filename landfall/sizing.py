"""Size-based heuristics for parallelism and broadcast joins."""

import re
from math import ceil

from pyspark.sql import DataFrame

# Minimum number of bytes that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, derived from the source file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether scanning `rows` would leave some of the cluster's cores idle."""
    return estimated_bytes(rows) < _default_parallelism(rows) * _MIN_SPLIT_BYTES


def task_count(*inputs: DataFrame, task_bytes: int) -> int:
    """Return a task count of one per `task_bytes` of input, capped at the number of cores."""
    return min(
        _default_parallelism(inputs[0]),
        max(1, sum(map(estimated_bytes, inputs)) // task_bytes),
    )


def bounded_task_count(
    rows: DataFrame, total_bytes: int, min_bytes: int, max_bytes: int
) -> int:
    """Return the task count for `total_bytes`: one per `min_bytes` up to the core count,
    then the smallest multiple of the core count that keeps each task within `max_bytes`.
    """
    cores = _default_parallelism(rows)
    min_tasks = ceil(total_bytes / max_bytes)
    if min_tasks > cores:
        return cores * ceil(min_tasks / cores)
    return max(1, min_tasks, min(cores, total_bytes // min_bytes))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits within the session's auto-broadcast join threshold."""
    threshold = rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold).groups()
    return estimated_bytes(rows) <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
