"""Tests for reading time slices from the capture archive's directory tree."""

import shutil

import pytest

from landfall.plans.slices import Hub, TimeSlice
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import CaptureTable, list_captured_slices
from landfall.streaming.runs import StreamRun
from tests.building import HUB, make_capture, captures
from tests.comparing import assert_rows_equal

ROWS = [
    make_capture(b"\xff\x00 not text", "2017-10-16 00:00:30"),
    make_capture(None, "2017-10-16 00:05:30", partition=11),
    make_capture("{}", "2017-10-16 01:00:30"),
    make_capture("", "2017-10-17 00:00:30"),
    make_capture("{}", "2017-11-01 00:00:30"),
    make_capture("{}", "2018-10-16 00:00:30"),
    make_capture("{}", "2017-10-16 00:00:30", hub=Hub("landing", "other")),
]


def parse_time_slices(
    granularity: str, timestamp: str = "2017-10-16 00:00:00"
) -> list[TimeSlice]:
    return [TimeSlice.parse(timestamp, granularity)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with a space"
    CaptureArchive(spark, str(archive_dir)).write(captures(spark, ROWS))
    return archive_dir


@pytest.mark.parametrize(
    ("depth", "count"), [("hour", 2), ("day", 3), ("month", 4), ("year", 5)]
)
def test_archive_and_table_return_same_slice(spark, root, depth, count):
    for source in (
        CaptureArchive(spark, str(root)),
        CaptureTable(captures(spark, ROWS)),
    ):
        assert_rows_equal(source.read(HUB, parse_time_slices(depth)), ROWS[:count])


def test_read_prunes_files_outside_slice(spark, root):
    files = (
        CaptureArchive(spark, str(root))
        .read(HUB, parse_time_slices("hour"))
        .inputFiles()
    )
    assert len(files) == 2 and all("/2017/10/16/00/" in file for file in files)


def test_slice_without_files_is_empty(spark, root):
    result_df = CaptureArchive(spark, str(root)).read(
        HUB, parse_time_slices("year", "1999-01-01 00:00:00")
    )
    assert result_df.isEmpty() and result_df.dtypes == captures(spark, []).dtypes


@pytest.mark.parametrize("name", ["30", "30.avro"])
def test_reads_capture_stored_as_regular_file(spark, root, tmp_path, name):
    minute_dir = tmp_path / "landing/dbchanges/0/2017/10/16/00/00"
    minute_dir.mkdir(parents=True)
    shutil.copyfile(next((root / ROWS[0][5]).glob("*.avro")), minute_dir / name)
    assert_rows_equal(
        CaptureArchive(spark, str(tmp_path)).read(HUB, parse_time_slices("day")),
        ROWS[:1],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_round_trips_non_avro_formats(spark, tmp_path, file_format):
    archive = CaptureArchive(spark, str(tmp_path), file_format)
    archive.write(captures(spark, ROWS[:2]))
    assert_rows_equal(archive.read(HUB, parse_time_slices("hour")), ROWS[:2])


def test_write_rejects_overwrite_and_path_traversal(spark, root):
    archive = CaptureArchive(spark, str(root))
    with pytest.raises(FileExistsError):
        archive.write(captures(spark, [make_capture("other", "2017-10-16 00:00:30")]))
    with pytest.raises(ValueError, match="out of the archive"):
        archive.write(captures(spark, [make_capture("{}", hub=Hub("..", "elsewhere"))]))
    assert_rows_equal(archive.read(HUB, parse_time_slices("hour")), ROWS[:2])
    assert [path.name for path in root.iterdir()] == ["landing"]


@pytest.mark.parametrize(
    ("namespace", "count"), [("land*", 0), ("l[a]nding", 1), ("*", 3)]
)
def test_hub_wildcard_must_be_entire_path_segment(spark, tmp_path, namespace, count):
    rows = [
        make_capture("{}", "2017-10-16 00:00:30", hub=Hub("l[a]nding", HUB.entity)),
        *ROWS[:2],
    ]
    archive = CaptureArchive(spark, str(tmp_path))
    archive.write(captures(spark, rows))
    for source in (archive, CaptureTable(captures(spark, rows))):
        assert_rows_equal(
            source.read(Hub(namespace, HUB.entity), parse_time_slices("hour")),
            rows[:count],
        )


def test_large_input_is_published_by_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("landfall.sources.archive.is_small", lambda df: False)
    monkeypatch.delattr("landfall.storage.Folder.receive")
    archive = CaptureArchive(spark, str(tmp_path))
    archive.write(captures(spark, ROWS))
    assert_rows_equal(archive.read(HUB, parse_time_slices("year")), ROWS[:5])


def test_stream_reads_only_files_within_slice(spark, root, tmp_path):
    stream = CaptureArchive(spark, str(root)).stream(
        HUB, within=parse_time_slices("month")[0]
    )
    batch_counts = []
    run = StreamRun(str(tmp_path))
    run.start(
        stream, lambda batch_df, label: batch_counts.append(batch_df.count())
    ).awaitTermination()
    assert batch_counts == [4]


def test_lists_captured_slices(spark):
    months = list_captured_slices(captures(spark, ROWS), "month")
    assert [month.folder for month in months] == ["2017/10", "2017/11", "2018/10"]
