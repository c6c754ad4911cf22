"""Run the CDC job for a list of launch requests."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Row

from landfall.changes.load import ChangeLoader, LoadReport
from landfall.concurrency import prefetch_resources
from landfall.errors import InvalidLaunch
from landfall.plans.slices import Hub, TimeSlice
from landfall.sources.captures import CaptureSource

_log = logging.getLogger(__name__)


class _Launch(NamedTuple):
    request_id: int
    loader: ChangeLoader
    hub: Hub
    slices: list[TimeSlice]


def load_requests(
    loader: ChangeLoader, source: CaptureSource, requests: Iterable[Row]
) -> dict[int, LoadReport]:
    """Load each valid request's slice in order and return the reports keyed by request ID.

    A request may also set `last_slice_text` to load a range of slices, and `targets` to restrict
    which tables are written.
    """
    return dict(iter_load_requests(loader, source, requests))


def iter_load_requests(
    loader: ChangeLoader, source: CaptureSource, requests: Iterable[Row]
) -> Iterator[tuple[int, LoadReport]]:
    """Lazy version of `load_requests`: each write runs only when the iterator advances to it."""
    launches = list(_valid_launches(loader, requests))
    contexts = (
        launch.loader.parse_slices(source, launch.hub, launch.slices)
        for launch in launches
    )
    with closing(
        prefetch_resources(loader.warehouse.spark, contexts)
    ) as parsed_launches:
        for launch, parsed in zip(launches, parsed_launches):
            yield launch.request_id, launch.loader.write(parsed)


def _valid_launches(loader: ChangeLoader, requests: Iterable[Row]) -> Iterator[_Launch]:
    for request in requests:
        options = request.asDict()
        last_slice_text = options.get("last_slice_text") or request.slice_text
        try:
            slices = TimeSlice.parse_range(
                request.slice_text, last_slice_text, request.slice_depth
            )
            hub = Hub(request.hub_namespace, request.hub_entity).lower()
            yield _Launch(
                request.request_id, loader.only(options.get("targets")), hub, slices
            )
        except InvalidLaunch as error:
            _log.warning("request %s is skipped: %s", request.request_id, error)
