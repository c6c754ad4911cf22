"""Load captured Event Hubs messages (CDC records and web events) into tables with Spark."""

from landfall.changes.load import ChangeLoader, load_changes
from landfall.plans.feeds import Feed, Feeds
from landfall.plans.slices import Hub, TimeSlice
from landfall.sinks.warehouse import Warehouse
from landfall.sources.archive import CaptureArchive
from landfall.web.load import EventLoader, load_events

__all__ = [
    "CaptureArchive",
    "ChangeLoader",
    "EventLoader",
    "Feed",
    "Feeds",
    "Hub",
    "TimeSlice",
    "Warehouse",
    "load_changes",
    "load_events",
]
