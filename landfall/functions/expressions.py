"""General-purpose helpers for building expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Builder = TypeVar("Builder", bound=Callable)


def built_once(build: Builder) -> Builder:
    """Cache the expressions that a function builds, per Spark context.

    Building a large expression takes thousands of JVM calls, and a multi-slice run needs the same
    expressions for every slice. Columns are immutable, so they are safe to share.
    """
    cached = lru_cache(maxsize=64)(
        lambda context, *args, **kwargs: build(*args, **kwargs)
    )
    return wraps(build)(
        lambda *args, **kwargs: cached(SparkContext.getOrCreate(), *args, **kwargs)
    )


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds once during planning, regardless of size."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], columns: str
) -> DataFrame:
    """Create a DataFrame for a small run report, using `columns` as the DDL schema."""
    rows_literal = nested_literal(list(rows), f"array<struct<{columns}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def no_rows(spark: SparkSession, columns: str) -> DataFrame:
    return create_report_df(spark, [], columns).limit(0)


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Use sparingly: it runs without codegen."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, computing each once per row (see `block_filter_pushdown`)."""
    return block_filter_pushdown(rows.withColumns(columns), *columns)


def block_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent filters on these columns from being pushed into the expressions that compute them.

    Spark pushes a filter through a projection by inlining the projected expression, which would
    parse a message once per condition. A generator blocks this, while filters on the other
    columns are still pushed down to the scan.
    """
    explode_expr = (
        f"explode(array(struct({', '.join(map(quoted, columns))}))) AS _pinned"
    )
    return rows.selectExpr("*", explode_expr).selectExpr(
        f"* EXCEPT (_pinned, {', '.join(map(quoted, columns))})", "_pinned.*"
    )
