"""Registry of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.captures import queries as capture_queries
from landfall.changes import queries as change_queries
from landfall.images import queries as image_queries
from landfall.streaming import queries as stream_queries
from landfall.web import queries as web_queries

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        capture_queries,
        change_queries,
        image_queries,
        web_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
