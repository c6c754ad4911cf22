"""Compare Spark and DuckDB results as multisets, ignoring row order but counting duplicates."""

from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from landfall.catalogue import QUERIES
from landfall.dataset import TABLES
from landfall.plain_sql import has_statement, get_statement

EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]

# Disable partition coalescing and automatic broadcast joins to simulate large inputs.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parametrize_datasets(*dataset_names: str):
    """Parametrize a test's `data_dir` by dataset name: a scale factor or `awkward`."""
    return pytest.mark.parametrize("data_dir", dataset_names, indirect=True)


def run_reference_sql(
    data_dir: Path | str, query_name: str, outer_query: str = "FROM result"
) -> pa.Table:
    """Run `outer_query` in DuckDB with the named reference query as the `result` CTE."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            f"WITH result AS ({get_statement(query_name)}) {outer_query}"
        ).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return hashable rows: lists as tuples, times as naive UTC, floats to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(result_df: DataFrame, expected: list[tuple]) -> None:
    actual_counts = Counter(rows_of(result_df))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    expected = run_reference_sql(data_dir, query_name)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, rows_of(expected))


def compare_selected_queries(
    spark, data_dir: Path, request, test_function
) -> dict[str, Future]:
    """Check the queries selected for `test_function` against DuckDB, concurrently for speed."""

    def compare(query_name: str) -> None:
        assert_matches_sql(
            QUERIES[query_name](spark, str(data_dir)), data_dir, query_name
        )

    test_cases = [
        item for item in request.session.items if item.function is test_function
    ]
    query_names = [case.callspec.params["name"] for case in test_cases]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return (
            (value - value.utcoffset()).replace(tzinfo=None) if value.tzinfo else value
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value
