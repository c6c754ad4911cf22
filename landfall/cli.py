"""Command-line interface. `changes` and `events` print their report as one line of JSON."""

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.catalogue import QUERIES
from landfall.changes.load import TargetsFailed, create_targets, load_changes
from landfall.changes.resume import resume_changes
from landfall.errors import LoadError
from landfall.plans.feeds import Feeds
from landfall.plans.slices import DEPTHS, Hub, TimeSlice
from landfall.plans.web_columns import DEFAULT_FILL_VALUE, STANDARD_KEYS
from landfall.session import build_session
from landfall.sinks.warehouse import Warehouse
from landfall.sources.archive import CaptureArchive
from landfall.streaming.changes import start_change_load
from landfall.streaming.events import start_event_load
from landfall.streaming.runs import StreamRun
from landfall.web.load import EVENT_TABLE, load_events

# How far the hub's clock may be ahead of this machine's.
_CLOCK_SKEW_TOLERANCE = timedelta(days=1)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a load was rejected or partially failed."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command_name")
    command = arguments.pop("command")
    spark = build_session(f"landfall {name}")
    if command is not _run_query:
        Warehouse(spark).warn_unless_lasting()
    try:
        report = command(spark, **arguments)
    except LoadError as error:
        if isinstance(error, TargetsFailed):
            print(json.dumps(asdict(error.report)))
        print(f"landfall {name}: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(asdict(report)))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall")
    commands = parser.add_subparsers(dest="command_name", required=True)

    def add_command(
        name: str, command, summary: str, *argument_groups
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    changes = add_command(
        "changes",
        load_changes,
        "load database changes",
        _add_slice_args,
        _archive,
        _feeds,
    )
    changes.add_argument(
        "--until", dest="last_slice_text", help="load all slices up to this one"
    )
    changes.add_argument("--targets", nargs="+", help="write only these")
    changes.add_argument(
        "--journal", action="store_true", help="note the files for a later stream"
    )

    resume = add_command(
        "resume",
        resume_changes,
        "load slices restartably",
        _add_slice_args,
        _archive,
        _feeds,
    )
    resume.add_argument(
        "--until", dest="last_slice_text", required=True, help="the last slice"
    )
    resume.add_argument(
        "--ledger", dest="ledger_path", required=True, help="the progress folder"
    )

    events = add_command(
        "events",
        load_events,
        "load web events",
        _add_slice_args,
        _archive,
        _add_event_table_args,
    )
    events.add_argument(
        "--infer-types", action="store_true", help="keep the values' JSON types"
    )
    events.add_argument(
        "--journal", action="store_true", help="note the files; skip noted ones"
    )

    add_command(
        "stream-changes",
        _stream_changes,
        "load arriving changes",
        _archive,
        _feeds,
        _add_stream_args,
    )
    add_command(
        "stream-events",
        _stream_events,
        "load arriving events",
        _archive,
        _add_event_table_args,
        _add_stream_args,
    )

    create = add_command(
        "create-targets",
        _create_targets,
        "create a feed file's missing targets",
        _feeds,
    )
    create.add_argument("--database")

    compact = add_command(
        "compact", _compact, "rewrite a table in few files, while nothing loads it"
    )
    compact.add_argument("table")
    compact.add_argument("--database")

    query = add_command("query", _run_query, "run a ready-made query on a data set")
    query.add_argument(
        "query_name", metavar="NAME", choices=sorted(QUERIES), help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    return parser


def _add_slice_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "slice_text", metavar="slice", help='such as "2024-01-31 10:00:00"'
    )
    parser.add_argument("depth", choices=DEPTHS)
    parser.add_argument(
        "--tolerant",
        dest="strict",
        action="store_false",
        help="quarantine bad rows and go on",
    )


def _archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("archive_root")
    parser.add_argument("namespace")
    parser.add_argument("entity")
    parser.add_argument("--format", dest="file_format", default="avro")
    parser.add_argument("--database", help="of the tables whose names have none")


def _feeds(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed_file")


def _add_event_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", default=EVENT_TABLE)
    parser.add_argument("--keys", dest="json_keys", nargs="+", default=STANDARD_KEYS)
    parser.add_argument(
        "--fill", default=DEFAULT_FILL_VALUE, help="for missing and empty values"
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("checkpoint")
    parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )


def _stream_changes(
    spark,
    archive_root,
    namespace,
    entity,
    feed_file,
    checkpoint,
    interval,
    file_format,
    database,
) -> None:
    feeds = Feeds.read(spark, feed_file)
    hub = Hub(namespace, entity).lower()
    archive = CaptureArchive(spark, archive_root, file_format)
    run = StreamRun(checkpoint, interval)

    def read_history(start_day: TimeSlice) -> DataFrame:
        return archive.read(
            hub, start_day.until(datetime.now(UTC) + _CLOCK_SKEW_TOLERANCE)
        )

    warehouse = Warehouse(spark, database)
    start_change_load(
        archive.stream(hub), feeds, warehouse, run, read_history
    ).awaitTermination()


def _stream_events(
    spark,
    archive_root,
    namespace,
    entity,
    checkpoint,
    interval,
    file_format,
    database,
    **layout,
) -> None:
    captures = CaptureArchive(spark, archive_root, file_format).stream(
        Hub(namespace, entity)
    )
    run = StreamRun(checkpoint, interval)
    start_event_load(
        captures, Warehouse(spark, database), run=run, **layout
    ).awaitTermination()


def _create_targets(spark: SparkSession, feed_file: str, database: str | None) -> None:
    create_targets(Warehouse(spark, database), Feeds.read(spark, feed_file))


def _compact(spark: SparkSession, table: str, database: str | None) -> None:
    warehouse = Warehouse(spark, database)
    warehouse.require(table)
    warehouse.compact(table)


def _run_query(
    spark: SparkSession, query_name: str, data_dir: str, output: str | None
) -> None:
    result = QUERIES[query_name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()
