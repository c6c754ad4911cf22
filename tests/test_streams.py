"""Streaming tests against a real archive: late-arriving files, restarts, and replayed batches."""

import json
import os
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from landfall.changes.load import ChangeLoader, create_targets
from landfall.dataset import MEMBER, WEB_HUB
from landfall.errors import ColumnMismatch
from landfall.functions.cells import NOT_IN_SOURCE
from landfall.functions.times import folder_time
from landfall.images.maintenance import add_column
from landfall.plans.feeds import Feeds
from landfall.sinks.batches import BatchTable
from landfall.sinks.journal import LoadJournal
from landfall.sinks.quarantine import CHANGE_QUARANTINE, WEB_QUARANTINE
from landfall.sources.archive import CaptureArchive
from landfall.storage import Folder
from landfall.streaming import changes, events
from landfall.streaming.members import start_update_matching
from landfall.streaming.repairs import RepairStore
from landfall.streaming.runs import StreamRun
from landfall.web.load import EventLoader
from tests.building import (
    HUB,
    ORDERS,
    SHOPS,
    make_capture,
    captures,
    make_change,
    get_sorted_column_values,
    with_read_counter,
    order,
    make_shop_change,
)
from tests.comparing import assert_rows_equal

FEEDS = Feeds([ORDERS, SHOPS])


class CrashingRun(StreamRun):
    """Fails after a batch is written but before it is committed to the checkpoint."""

    def start(self, stream, write, mode="append"):
        def write_and_crash(batch_df, label):
            write(batch_df, label)
            raise ConnectionError("crashed on purpose")

        return super().start(stream, write_and_crash, mode)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that archives rows and runs a stream, optionally crashing it once first."""
    archive = CaptureArchive(spark, str(tmp_path / "archive"))
    checkpoint = str(tmp_path / "checkpoint")

    def write_and_process(start, *rows, hubs=(HUB,), crash=False):
        archive.write(captures(spark, list(rows)))
        streams = [archive.stream(hub) for hub in hubs]
        if crash:
            with pytest.raises(Exception, match="crashed on purpose"):
                start(*streams, run=CrashingRun(checkpoint)).awaitTermination()
        query = start(*streams, run=StreamRun(checkpoint))
        query.awaitTermination()
        return query

    return write_and_process


def capture_on_day(day: int, body: str, hour: int = 10) -> tuple:
    return make_capture(body, f"2024-01-{day:02} {hour}:00:00")


def test_reload_deletes_only_earlier_days_regardless_of_arrival_order(
    arrive, warehouse
):
    start = partial(changes.start_change_load, feeds=FEEDS, warehouse=warehouse)
    arrive(
        start,
        capture_on_day(1, make_shop_change("INSERT", 1)),
        capture_on_day(4, make_shop_change("INSERT", 4)),
        capture_on_day(1, order("INSERT", 1)),
    )
    arrive(
        start,
        capture_on_day(3, make_shop_change("REFRESH", 3)),
        capture_on_day(3, order("INSERT", 3)),
        capture_on_day(3, "{"),
        crash=True,
    )
    arrive(
        start,
        capture_on_day(2, make_shop_change("REFRESH", 2)),
        capture_on_day(3, make_shop_change("REFRESH", 33), hour=11),
    )
    assert get_sorted_column_values(warehouse.read("shop_image"), "ID") == [
        "3",
        "33",
        "4",
    ]
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == ["1", "3"]
    assert get_sorted_column_values(warehouse.read(CHANGE_QUARANTINE), "reason") == [
        "no_table"
    ]


def test_streaming_target_supports_adding_column_between_runs(arrive, warehouse):
    def make_starter(feed):
        return partial(
            changes.start_change_load, feeds=Feeds([feed]), warehouse=warehouse
        )

    arrive(make_starter(SHOPS), capture_on_day(3, make_shop_change("REFRESH", 3)))
    add_column(warehouse, "shop_image", "CITY")
    insert_with_city = make_change("shop.shops", "INSERT", {"ID": 4, "CITY": "Ilo"})
    evolved_feed = replace(SHOPS, columns=(*SHOPS.columns, "CITY"))
    arrive(
        make_starter(evolved_feed),
        capture_on_day(4, insert_with_city),
        capture_on_day(2, make_shop_change("INSERT", 2)),
    )
    assert_rows_equal(
        warehouse.read("shop_image").select("ID", "CITY", "isDeleted"),
        [("3", NOT_IN_SOURCE, "false"), ("4", "Ilo", "false")],
    )


def test_stream_requires_history_to_migrate_batch_target(arrive, warehouse):
    create_targets(warehouse, FEEDS)
    start = partial(changes.start_change_load, feeds=FEEDS, warehouse=warehouse)
    with pytest.raises(ColumnMismatch, match="partitioned"):
        arrive(start, capture_on_day(1, make_shop_change("INSERT", 1)))


def test_stream_resumes_from_journaled_slices_and_loads_late_files(
    spark, arrive, warehouse
):
    batch_rows = [
        capture_on_day(day, make_shop_change("INSERT", day)) for day in (1, 2)
    ]
    batch_rows += [capture_on_day(2, order("INSERT", 2)), capture_on_day(2, "{")]
    late_rows = [
        capture_on_day(2, make_shop_change("REFRESH", 22), hour=11),
        capture_on_day(1, order("INSERT", 1), hour=11),
    ]
    create_targets(warehouse, FEEDS)
    ChangeLoader(FEEDS, warehouse, strict=False).load(
        captures(spark, batch_rows), depth="day"
    )
    LoadJournal(warehouse).record(captures(spark, batch_rows))

    def read_history(day):
        return captures(spark, batch_rows + late_rows).filter(
            folder_time() >= day.start
        )

    start = partial(
        changes.start_change_load,
        feeds=FEEDS,
        warehouse=warehouse,
        history=read_history,
    )
    arrive(start, *batch_rows, *late_rows, crash=True)
    assert get_sorted_column_values(warehouse.read("shop_image"), "ID") == ["2", "22"]
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == ["1", "2"]
    assert warehouse.read(CHANGE_QUARANTINE).count() == 1


def test_more_recent_predecessor_supersedes_earlier_repair(arrive, warehouse):
    def read_repaired_rows():
        return repairs.read().selectExpr("cells[2]", "isDeleted")

    repairs = RepairStore(warehouse, "repairs", FEEDS)
    update_without_before_image = make_change(
        "shop.orders", "UPDATE", {"ID": 1, "DUE": "b"}, changeSequence="3"
    )
    arrive(
        repairs.start,
        *[capture_on_day(3, update_without_before_image)] * 2,
        capture_on_day(3, "{"),
    )
    assert get_sorted_column_values(repairs.quarantined(), "reason") == [
        *["no_before_image"] * 2,
        "no_table",
    ]
    arrive(
        repairs.start,
        capture_on_day(1, order("INSERT", 1, "a", changeSequence="1")),
        crash=True,
    )
    assert_rows_equal(read_repaired_rows(), [("b", "false"), ("a", "true")])
    arrive(
        repairs.start,
        capture_on_day(2, order("UPDATE", 1, "b", "a", changeSequence="2")),
    )
    assert_rows_equal(read_repaired_rows(), [("b", "false")])
    assert get_sorted_column_values(repairs.quarantined(), "reason") == ["no_table"]


def test_events_are_loaded_exactly_once_after_crash(arrive, warehouse):
    start = partial(
        events.start_event_load, warehouse=warehouse, table="events", json_keys=["n"]
    )
    arrive(start, capture_on_day(2, '{"n": 1}'), capture_on_day(2, "[]"), crash=True)
    arrive(start, capture_on_day(1, '{"n": 1}'))
    assert get_sorted_column_values(warehouse.read("events"), "n") == ["1", "1"]
    assert get_sorted_column_values(warehouse.read(WEB_QUARANTINE), "reason") == [
        "not_object"
    ]


def test_stream_appends_to_batch_loaded_table_and_parses_once(spark, arrive, warehouse):
    def start(stream, run):
        counted_stream, read_counters[0] = with_read_counter(stream)
        return events.start_event_load(counted_stream, warehouse, "events", run, ["n"])

    read_counters = [None]
    EventLoader(warehouse, "events", ["n"]).load(captures(spark, ['{"n": 1}']))
    arrive(start, capture_on_day(1, '{"n": 2}'), capture_on_day(2, '{"n": 3}'))
    assert_rows_equal(
        warehouse.read("events").drop("fullmsg"), [("1",), ("2",), ("3",)]
    )
    assert read_counters[0].value == 2 and not warehouse.partition_columns("events")


def test_partially_moved_batch_is_completed_on_restart(spark, warehouse, monkeypatch):
    def move_one_file_and_crash(folder, source, name):
        monkeypatch.undo()
        folder.receive(source, name)
        raise ConnectionError

    df = spark.range(9, numPartitions=3)
    monkeypatch.setattr(Folder, "receive", move_one_file_and_crash)
    with pytest.raises(ConnectionError):
        BatchTable(warehouse, "numbers", df.schema).append(df, "run-1")
    restarted_table = BatchTable(warehouse, "numbers", df.schema)
    assert [restarted_table.append(df, label) for label in ("run-1", "run-10")] == [
        False,
        True,
    ]
    assert get_sorted_column_values(warehouse.read("numbers"), "id") == sorted(
        [*range(9)] * 2
    )


def test_batch_append_is_idempotent_after_compaction(spark, warehouse):
    df = spark.range(9, numPartitions=3)
    for label in ("run-1", "run-2"):
        BatchTable(warehouse, "numbers", df.schema).append(df, label)
    warehouse.compact("numbers")
    assert not BatchTable(warehouse, "numbers", df.schema).append(df, "run-2")
    numbers_df = warehouse.read("numbers")
    assert (len(numbers_df.inputFiles()), numbers_df.count()) == (1, 18)


def test_late_file_is_loaded_regardless_of_modification_time(
    spark, arrive, warehouse, tmp_path
):
    start = partial(
        events.start_event_load, warehouse=warehouse, table="events", json_keys=["n"]
    )
    arrive(start, capture_on_day(20, '{"n": 1}'))
    CaptureArchive(spark, str(tmp_path / "archive")).write(
        captures(spark, [capture_on_day(1, '{"n": 2}')])
    )
    for file in tmp_path.glob("archive/*/*/*/2024/01/01/**/*.avro"):
        os.utime(file, (86_400, 86_400))
    arrive(start)
    assert get_sorted_column_values(warehouse.read("events"), "n") == ["1", "2"]


def test_deduplication_state_persists_across_restarts(arrive, warehouse):
    start = partial(
        events.start_distinct_event_load, warehouse=warehouse, table="events"
    )
    arrive(start, capture_on_day(20, "{}"), capture_on_day(20, "{}"), crash=True)
    query = arrive(start, capture_on_day(1, "{}"), capture_on_day(1, "{ }"))
    assert [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ] == [2]
    assert get_sorted_column_values(warehouse.read("events"), "fullmsg") == [
        "{ }",
        "{}",
    ]


def test_schema_alert_is_emitted_once(arrive, warehouse):
    start = partial(
        changes.start_schema_alerts, feeds=FEEDS, warehouse=warehouse, table="alerts"
    )
    schema_drift_bodies = [
        make_change("shop.shops", "INSERT", {"id": None}),
        make_change("Shop.Staff", "INSERT", {}),
    ]
    arrive(start, capture_on_day(1, schema_drift_bodies[0]), crash=True)
    assert_rows_equal(warehouse.read("alerts"), [("shop.shops", "id", "new_column")])
    arrive(start, *(capture_on_day(2, body) for body in schema_drift_bodies))
    assert get_sorted_column_values(warehouse.read("alerts"), "source_table") == [
        "shop.shops",
        "shop.staff",
    ]


def test_late_changes_update_hourly_window_counts(arrive, warehouse):
    counts = changes.hourly_count_table(warehouse, "counts")
    start = partial(changes.start_hourly_counts, counts=counts)
    body = order("INSERT", 1, timestamp="2024-01-01T05:59:59.999")
    arrive(start, capture_on_day(1, body), capture_on_day(9, order("INSERT", 2)))
    arrive(start, capture_on_day(20, body), crash=True)
    assert_rows_equal(
        counts.read().select("window_start", "row_count"),
        [(datetime(2024, 1, 1, 5), 2), (datetime(2024, 1, 9, 10), 1)],
    )


def test_late_event_merges_two_visits(arrive, warehouse):
    def make_web_event(event_time):
        return make_capture('{"ut.visitor_id": "v"}', f"2024-01-01 {event_time}")

    visits = events.VisitStore(warehouse, "spans")
    arrive(
        visits.start,
        make_web_event("10:00:00"),
        make_web_event("11:00:00"),
        make_web_event("11:30:01"),
    )
    assert get_sorted_column_values(visits.read(), "event_count") == [1, 1, 1]
    arrive(visits.start, *[make_web_event("10:30:00")] * 2, crash=True)
    assert_rows_equal(
        visits.read().select("started_at", "event_count"),
        [(datetime(2024, 1, 1, 10), 3), (datetime(2024, 1, 1, 11, 30, 1), 1)],
    )


def test_updates_join_events_regardless_of_arrival_order(arrive, warehouse):
    def make_web_event(event_time):
        body = json.dumps({"member_id_hash": "m", "page_name": event_time})
        return make_capture(body, f"2024-01-01 {event_time}", hub=WEB_HUB)

    def make_member_update(member_id, day):
        data = {"MEMBER_ID": member_id, "MEMBER_HASH": "m"}
        return capture_on_day(
            day,
            make_change(
                "core.member", "UPDATE", data, timestamp="2024-01-01T10:30:00.000"
            ),
        )

    start = partial(
        start_update_matching, member=MEMBER, warehouse=warehouse, table="pairs"
    )
    arrive(
        start,
        make_member_update(1, 1),
        make_web_event("09:59:59"),
        make_web_event("10:00:00"),
        hubs=(HUB, WEB_HUB),
    )
    late_rows = [
        make_member_update(2, 25),
        *[make_web_event("10:30:00")] * 2,
        make_web_event("10:30:01"),
    ]
    arrive(start, *late_rows, hubs=(HUB, WEB_HUB), crash=True)
    assert warehouse.read("pairs_seen").count() == 6
    assert_rows_equal(
        warehouse.read("pairs").select("member_id", "page_name"),
        [
            (member_id, event_time)
            for member_id in "12"
            for event_time in ("10:00:00", "10:30:00")
        ],
    )
