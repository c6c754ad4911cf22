"""Submit independent Spark actions concurrently, so that small ones share the cluster.

The actions inherit the caller's job group, so cancelling the caller cancels them too.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
MAX_PREFETCH = 3

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all actions to completion and return the results in order, or raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def prefetch_resources(
    spark: SparkSession, resources: Iterable[AbstractContextManager[Result]]
) -> Iterator[Result]:
    """Enter, yield and exit each resource in order, prefetching the next few in the background.

    This lets a multi-slice run parse upcoming slices while it writes the current one.
    """
    remaining = iter(resources)
    prefetch_queue: deque[tuple[ExitStack, Future]] = deque()
    pool = ThreadPoolExecutor(MAX_PREFETCH)

    def fill_queue() -> None:
        for resource in islice(remaining, MAX_PREFETCH - len(prefetch_queue)):
            stack = ExitStack()
            enter = inheritable_thread_target(spark)(stack.enter_context)
            prefetch_queue.append((stack, pool.submit(enter, resource)))

    try:
        fill_queue()
        while prefetch_queue:
            stack, future = prefetch_queue.popleft()
            with stack:
                result = future.result()
                fill_queue()
                yield result
    finally:
        pool.shutdown()
        for stack, _ in prefetch_queue:
            stack.close()
