"""End-to-end CLI tests, from an Avro archive to warehouse tables."""

import json

import pytest

from landfall.cli import main
from landfall.sinks.quarantine import WEB_QUARANTINE
from landfall.sources.archive import CaptureArchive
from tests.building import (
    ORDERS,
    make_capture,
    captures,
    get_sorted_column_values,
    build_feed_config_json,
    order,
)

FIRST_DAY = ("2024-01-01 00:00:00", "day")
UNTIL_ARGS = ("--until", "2024-01-03 00:00:00")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    rows = [
        make_capture(order("INSERT", day), f"2024-01-0{day} 10:00:00")
        for day in (1, 3, 4)
    ]
    rows.append(make_capture("cut off", "2024-01-03 11:00:00"))
    CaptureArchive(spark, str(input_dir / "archive")).write(captures(spark, rows))
    (input_dir / "feeds.json").write_text(build_feed_config_json(ORDERS))
    return (
        str(input_dir / "archive"),
        "landing",
        "dbchanges",
        str(input_dir / "feeds.json"),
    )


@pytest.fixture
def landfall(warehouse):
    return lambda *args: main([*args, "--database", warehouse.database])


def test_changes_command(landfall, inputs, warehouse, capsys):
    archive_root, _, _, feed_file = inputs
    assert landfall("changes", *FIRST_DAY, *inputs) == 1
    assert (
        json.loads(capsys.readouterr().out)["targets"][0]["status"] == "missing_target"
    )
    assert landfall("create-targets", feed_file) == 0
    assert landfall("changes", *FIRST_DAY, *inputs, *UNTIL_ARGS) == 1
    assert "1 of 3 captured rows" in capsys.readouterr().err
    mixed_case_inputs = (archive_root, "LANDING", "DBChanges", feed_file)
    assert (
        landfall("changes", *FIRST_DAY, *mixed_case_inputs, *UNTIL_ARGS, "--tolerant")
        == 0
    )
    assert landfall("changes", "1999-01-01 00:00:00", "year", *inputs) == 0
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == ["1", "3"]


def test_warns_about_non_persistent_catalog(landfall, inputs, caplog):
    assert landfall("create-targets", inputs[-1]) == 0
    assert "forgets its tables" in caplog.text


def test_rejects_unknown_targets(landfall, inputs, capsys):
    assert (
        landfall("changes", *FIRST_DAY, *inputs, "--targets", "order_image", "other")
        == 1
    )
    assert "no feed writes to other" in capsys.readouterr().err


def test_resume_command(landfall, inputs, warehouse, tmp_path):
    landfall("create-targets", inputs[-1])
    command = ("resume", *FIRST_DAY, *inputs, *UNTIL_ARGS, "--ledger", str(tmp_path))
    assert [
        landfall(*command),
        landfall(*command, "--tolerant"),
        landfall(*command),
    ] == [1, 0, 0]
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == ["1", "3"]


def test_events_command(landfall, inputs, warehouse, capsys):
    assert (
        landfall("events", *FIRST_DAY, *inputs[:3], "--keys", "absent", "--fill", "-")
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "rows_written": 1,
        "rows_rejected": 0,
    }
    assert get_sorted_column_values(warehouse.read("web_events"), "absent") == ["-"]


def test_stream_commands(landfall, inputs, warehouse, tmp_path):
    assert landfall("stream-changes", *inputs, str(tmp_path / "changes")) == 0
    assert landfall("stream-events", *inputs[:3], str(tmp_path / "events")) == 0
    assert (
        warehouse.read("order_image").count()
        == warehouse.read("web_events").count()
        == 3
    )


def test_stream_skips_files_from_journaled_slices(
    landfall, inputs, warehouse, tmp_path
):
    landfall("create-targets", inputs[-1])
    assert landfall("changes", *FIRST_DAY, *inputs, "--journal") == 0
    assert landfall("stream-changes", *inputs, str(tmp_path)) == 0
    assert get_sorted_column_values(warehouse.read("order_image"), "ID") == [
        "1",
        "3",
        "4",
    ]


def test_journaled_events_are_loaded_once_per_table(
    landfall, spark, warehouse, tmp_path
):
    def write_captures(day, hour, *bodies):
        rows = [make_capture(body, f"2024-01-0{day} {hour}:00:00") for body in bodies]
        CaptureArchive(spark, source_args[0]).write(captures(spark, rows))

    source_args = (str(tmp_path / "archive"), "landing", "dbchanges")
    load_args = ("events", *FIRST_DAY, *source_args, "--keys", "n", "--journal")
    write_captures(1, 10, '{"n": 1}', "[]")
    assert [
        landfall(*load_args),
        landfall(*load_args, "--tolerant"),
        landfall(*load_args),
    ] == [1, 0, 0]
    write_captures(1, 11, '{"n": 2}')
    assert (
        landfall(*load_args)
        == landfall(*load_args, "--tolerant", "--table", "other")
        == 0
    )
    stream_args = (
        "stream-events",
        *source_args,
        str(tmp_path / "checkpoint"),
        "--keys",
        "n",
    )
    assert landfall(*stream_args) == 0
    write_captures(2, 10, '{"n": 3}')
    assert landfall(*stream_args) == 0
    assert get_sorted_column_values(warehouse.read("web_events"), "n") == [
        "1",
        "2",
        "3",
    ]
    assert get_sorted_column_values(warehouse.read("other"), "n") == ["1", "2"]
    assert warehouse.read(WEB_QUARANTINE).count() == 2


def test_stream_with_new_checkpoint_does_not_overwrite_earlier_batches(
    landfall, inputs, warehouse, tmp_path
):
    for checkpoint in ("first", "second"):
        assert landfall("stream-events", *inputs[:3], str(tmp_path / checkpoint)) == 0
    assert landfall("compact", "web_events") == 0
    assert warehouse.read("web_events").count() == 6


def test_query_command(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "capture_unpack",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert not spark.read.parquet(output_path).isEmpty()
