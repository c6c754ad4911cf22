"""Tests for table upserts, compaction and rebuilds."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from landfall.captures import compaction
from landfall.captures.compaction import compact, deduplicate_messages
from landfall.errors import ColumnMismatch
from landfall.functions.cells import NOT_IN_SOURCE
from landfall.images.claims import ClaimsByMonth
from landfall.images.maintenance import add_column, deduplicate_table
from landfall.images.state import CurrentRows
from landfall.operators.changes import apply_changes, to_table_layout
from landfall.plans.feeds import AUDIT_COLUMNS, Feeds
from landfall.sinks.keyed import UpsertTable
from tests.building import (
    ORDERS,
    make_capture,
    captures,
    get_sorted_column_values,
    make_df,
    order,
    list_table_names,
)
from tests.comparing import assert_rows_equal


def images(spark, *changes):
    """Build a DataFrame of row images from (sequence, operation, key, due) tuples."""
    bodies = [
        order(op, key, due, changeSequence=str(seq)) for seq, op, key, due in changes
    ]
    return apply_changes(captures(spark, bodies), Feeds([ORDERS]))


def test_only_newer_change_restores_deleted_row(spark, warehouse):
    current = CurrentRows(warehouse, "orders", ORDERS)
    early_df = images(
        spark, (5, "DELETE", 1, "a"), (5, "DELETE", 2, "a"), (5, "INSERT", 3, "a")
    )
    late_df = images(
        spark, (4, "INSERT", 1, "b"), (6, "INSERT", 2, "b"), (4, "UPDATE", 3, "b")
    )
    for merge_order in ((early_df, late_df), (late_df, early_df)):
        current.merge(*merge_order)
        assert_rows_equal(current.read().select("id", "due"), [("2", "b"), ("3", "a")])


def totals(spark, keys: range, total: int):
    df = spark.range(keys.start, keys.stop, keys.step, numPartitions=1)
    return df.select(F.col("id").alias("key"), F.lit(total).alias("total"))


@pytest.fixture
def counts(spark, warehouse):
    """Create an upsert table that is large relative to its size thresholds."""
    table = UpsertTable(warehouse, "counts", "key bigint", "total int")
    table.flush_bytes, table.file_bytes, table.bucket_bytes = 0, 0, 30_000
    table.merge(totals(spark, range(20_000), 2))
    return table


def test_bucket_count_increases_as_upsert_table_grows(spark, warehouse, counts):
    assert len(warehouse.partitions("counts")) == 4
    counts.merge(totals(spark, range(10_000, 90_000), 3))
    assert (
        len(warehouse.partitions("counts"))
        == len(warehouse.read("counts").inputFiles())
        == 16
    )
    assert warehouse.read("counts_recent").isEmpty()
    reopened = UpsertTable(warehouse, "counts", "key bigint", "total int")
    assert_rows_equal(
        reopened.read().groupBy("total").count(), [(2, 10_000), (3, 80_000)]
    )


def test_small_merge_across_all_buckets_is_visible_without_rewrite(
    spark, warehouse, counts
):
    original_files = set(warehouse.read("counts").inputFiles())
    counts.merge(totals(spark, range(0, 20_000, 100), 3), totals(spark, range(2), 1))
    assert set(warehouse.read("counts").inputFiles()) == original_files
    assert_rows_equal(counts.read().groupBy("total").count(), [(2, 19_800), (3, 200)])


def test_flush_and_lookup_prune_unrelated_buckets(spark, warehouse, counts):
    original_files = set(warehouse.read("counts").inputFiles())
    single_key_df = totals(spark, range(7, 8), 5)
    counts.merge(single_key_df)
    counts.flush()
    unchanged_files = original_files & set(warehouse.read("counts").inputFiles())
    assert len(unchanged_files) == len(original_files) - 1
    for file in unchanged_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(urlparse(file).path).write_bytes(b"not Parquet")
    assert_rows_equal(counts.rows_for(single_key_df), [(7, 5)])


def test_claims_move_between_months_without_rewriting_other_partitions(
    spark, warehouse
):
    claims = ClaimsByMonth(warehouse, "claims", ORDERS)
    due_dates = {1: "2024-01-09", 2: "2024-02-09", 3: "2024-03-09", 4: "2024-02-30"}
    claims.merge(
        images(spark, *((5, "INSERT", key, due) for key, due in due_dates.items()))
    )
    march_files = [file for file in claims.read().inputFiles() if "2024-03" in file]

    changes = [
        (6, "UPDATE", 1, "2024-02-01"),
        (6, "DELETE", 4, "x"),
        (4, "UPDATE", 3, "2023-01-01"),
    ]
    assert claims.merge(images(spark, *changes)) == {"2024-01", "2024-02", "unknown"}
    assert (
        claims.merge(images(spark, *changes, (5, "INSERT", 4, "2024-04-04"))) == set()
    )
    assert_rows_equal(
        claims.read().select("id", "service_month"),
        [("1", "2024-02"), ("2", "2024-02"), ("3", "2024-03")],
    )
    assert [p["service_month"] for p in warehouse.partitions("claims")] == [
        "2024-02",
        "2024-03",
    ]
    assert march_files and set(march_files) <= set(claims.read().inputFiles())


def test_recompaction_overwrites_only_affected_day(spark, warehouse):
    def create_hub_df(*rows):
        return captures(spark, list(rows)).withColumn("hub", F.lit("cdc"))

    first = make_capture("a", "2024-01-01 10:00:00")
    second = make_capture("bb", "2024-01-02 10:00:00")
    compact(create_hub_df(first, first, second), warehouse, "compact")
    late = make_capture("bb", "2024-01-02 11:00:00")
    report = compact(create_hub_df(second, second, late), warehouse, "compact")
    assert_rows_equal(report, [("cdc", date(2024, 1, 2), 2, 3, 2, 4)])
    assert_rows_equal(
        warehouse.read("compact").drop("hub", "slice_day"), [first, second, late]
    )
    assert len(warehouse.read("compact").inputFiles()) == 2


def test_compaction_shuffles_bodies_once_and_deduplicates_skewed_input(
    spark, monkeypatch, capsys
):
    rows = [make_capture("a", "2024-01-01 10:00:00") for _ in range(9)]
    hub_df = captures(spark, rows + rows[:2] + rows[:1] * 9).withColumn(
        "hub", F.lit("cdc")
    )
    daily_counts = [("cdc", date(2024, 1, 1), 20)]
    daily_counts_df = make_df(
        spark, daily_counts, "hub string, slice_day date, source_rows int"
    )
    deduplicate_messages(hub_df, daily_counts_df).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(compaction, "_ROWS_PER_FILE", 5)
    assert_rows_equal(
        deduplicate_messages(hub_df, daily_counts_df).drop("hub", "slice_day"), rows
    )


def test_day_with_few_large_messages_is_compacted_into_multiple_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "_BYTES_PER_FILE", 50_000)
    rows = [make_capture("x" * 1000, sequence_number=i) for i in range(400)]
    hub_df = captures(spark, rows + rows[:50]).withColumn("hub", F.lit("web"))
    report = compact(hub_df, warehouse, "compact")
    assert_rows_equal(report, [("web", date(2024, 1, 31), 1, 450, 400, 400_000)])
    assert_rows_equal(warehouse.read("compact").drop("hub", "slice_day"), rows)
    rows_per_file_df = warehouse.read("compact").groupBy("_metadata.file_path").count()
    assert (
        rows_per_file_df.count() == 9
        and max(get_sorted_column_values(rows_per_file_df, "count")) <= 70
    )


def test_multi_file_compaction_shuffles_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(compaction, "_ROWS_PER_FILE", 5)
    hub_df = captures(spark, ["a"] * 20).withColumn("hub", F.lit("cdc"))
    daily_counts = [("cdc", date(2024, 1, 31), 20)]
    daily_counts_df = make_df(
        spark, daily_counts, "hub string, slice_day date, source_rows int"
    )
    deduplicate_messages(hub_df, daily_counts_df).explain()
    plan = capsys.readouterr().out.lower()
    assert plan.count("exchange shufflepartitionidpassthrough") == 1
    assert "exchange hashpartitioning" not in plan


def test_recovers_rebuild_interrupted_after_table_drop(spark, warehouse):
    warehouse.save("log_next_0123456789ab", spark.range(3))
    warehouse.recover("log")
    assert list_table_names(warehouse) == ["log"] and warehouse.read("log").count() == 3


def test_rebuild_preserves_partitioning_and_keeps_backup(spark, warehouse):
    rows = [(1, "x"), (1, "x"), (None, "y"), (None, "y"), (2, "y")]
    warehouse.save(
        "log", make_df(spark, rows, "n int, part string"), partition_by=["part"]
    )
    backup = deduplicate_table(warehouse, "log")
    deduplicate_table(warehouse, "log")
    assert_rows_equal(warehouse.read("log"), list(set(rows)))
    assert_rows_equal(warehouse.read(backup), rows)
    assert warehouse.partition_columns("log") == ["part"]


def test_new_column_is_inserted_before_audit_columns(spark, warehouse):
    warehouse.save(
        "orders", to_table_layout(images(spark, (1, "INSERT", 1, "a")), ORDERS.columns)
    )
    add_column(warehouse, "orders", "NOTE")
    assert warehouse.read("orders").columns == [*ORDERS.columns, "NOTE", *AUDIT_COLUMNS]
    assert get_sorted_column_values(warehouse.read("orders"), "NOTE") == [NOT_IN_SOURCE]
    with pytest.raises(ColumnMismatch):
        add_column(warehouse, "orders", "note")
