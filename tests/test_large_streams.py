"""No streaming task holds an entire input split or the full history of a hot key."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landfall.changes.repair import with_predecessors
from landfall.plans.feeds import Feeds
from landfall.sinks.keyed import UpsertTable
from landfall.streaming.repairs import RepairStore
from landfall.streaming.replay import replay
from tests.building import (
    ORDERS,
    make_capture,
    captures,
    make_change,
    get_sorted_column_values,
    make_df,
    order,
)
from tests.comparing import assert_rows_equal, rows_of


def test_replay_delivers_all_rows_without_partitioned_write(spark, monkeypatch):
    def start_query(stream, run):
        return run.start(
            stream, lambda batch_df, label: batches.append(rows_of(batch_df))
        )

    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    rows = [make_capture("a", f"2024-01-{day:02} 10:00:00") for day in range(1, 31)] * 2
    batches = []
    replay(start_query, captures(spark, rows))
    assert len(batches) >= 3
    assert sorted(row for batch in batches for row in batch) == sorted(rows)


def test_hot_key_bucket_is_written_to_multiple_files(spark, warehouse):
    table = UpsertTable(
        warehouse, "log", "key string, step int", "total int", bucket_by=["key"]
    )
    table.task_rows = 100
    rows = [("busy", step, 2) for step in range(400)] + [
        ("rare", 0, 2),
        (None, None, 2),
    ]
    newer_df = make_df(spark, rows, "key string, step int, total int")
    table.merge(newer_df, newer_df.withColumn("total", F.lit(1)))
    table.flush()
    assert_rows_equal(table.read(), rows)
    rows_per_file_df = warehouse.read("log").groupBy("_metadata.file_path").count()
    assert max(get_sorted_column_values(rows_per_file_df, "count")) <= table.task_rows


def test_predecessor_lookup_only_includes_keys_needing_repair(
    spark, warehouse, monkeypatch
):
    def record_keys(entries_df):
        looked_up_keys.update(get_sorted_column_values(entries_df, "row_key"))
        return with_predecessors(entries_df)

    looked_up_keys = set()
    monkeypatch.setattr("landfall.streaming.repairs.with_predecessors", record_keys)
    inserts = [order("INSERT", key, "a", changeSequence="1") for key in range(20)]
    incomplete_update = make_change(
        "shop.orders", "UPDATE", {"ID": 7, "DUE": "b"}, changeSequence="2"
    )
    repairs = RepairStore(warehouse, "repairs", Feeds([ORDERS]))
    replay(repairs.start, captures(spark, [*inserts, incomplete_update]).coalesce(1))
    assert_rows_equal(
        repairs.read().selectExpr("cells[2]", "isDeleted"),
        [("b", "false"), ("a", "true")],
    )
    assert looked_up_keys == {"7"}
