"""Time slices and the archive directory layout for a hub's capture files.

Capture files are stored at `namespace/entity/partition/YYYY/MM/DD/HH/MI/SS`, so an hour, day,
month or year slice maps to one directory per hub partition.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidLaunch
from landfall.functions.expressions import (
    built_once,
    null_unless_matches,
    null_if_empty,
)
from landfall.functions.times import day_of, day_start, folder_time

# Slice granularities, in the order of the archive's date directories.
DEPTHS = ("year", "month", "day", "hour")

_SLICE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)
_MAX_SLICE_DURATIONS = {
    "year": timedelta(days=366),
    "month": timedelta(days=31),
    "day": timedelta(days=1),
    "hour": timedelta(hours=1),
}
_TIME_LEVELS = 6


@dataclass(frozen=True, order=True)
class TimeSlice:
    """One hour, day, month or year, based on the timestamp in the capture path."""

    start: datetime
    depth: str

    @classmethod
    def parse(cls, text: str | None, depth: str | None) -> "TimeSlice":
        """Parse a timestamp such as `2024-01-31 10:00:00` and return the slice containing it."""
        error = InvalidLaunch(
            "bad_slice", f"{text!r} is not a time like 2024-01-31 10:00:00"
        )
        if not re.fullmatch(_SLICE_PATTERN, text or ""):
            raise error
        try:
            timestamp = datetime(*map(int, re.split("[- :]", text)))
        except ValueError:
            raise error from None
        return cls.holding(timestamp, depth)

    @classmethod
    def parse_range(
        cls, start_text: str, end_text: str, depth: str
    ) -> list["TimeSlice"]:
        """Return the slices covering the range between two timestamp strings, inclusive."""
        first = cls.parse(start_text, depth)
        last = cls.parse(end_text, depth)
        if last < first:
            raise InvalidLaunch("bad_slice", f"{end_text!r} lies before {start_text!r}")
        return first.until(last.start)

    @classmethod
    def holding(cls, timestamp: datetime, depth: str | None) -> "TimeSlice":
        if depth not in DEPTHS:
            raise InvalidLaunch(
                "bad_depth", f"{depth!r} is none of {', '.join(DEPTHS)}"
            )
        num_fields = DEPTHS.index(depth) + 1
        fields = timestamp.utctimetuple()[:num_fields] + (1, 1, 1, 0)[num_fields:]
        return cls(datetime(*fields, tzinfo=UTC), depth)

    @property
    def following(self) -> "TimeSlice":
        return self.holding(self.start + _MAX_SLICE_DURATIONS[self.depth], self.depth)

    def until(self, end_time: datetime) -> list["TimeSlice"]:
        """Return the slices from this one through the one containing `end_time`, inclusive."""
        slices = [self]
        last = self.holding(end_time, self.depth)
        while slices[-1] < last:
            slices.append(slices[-1].following)
        return slices

    @property
    def folder(self) -> str:
        """The date path shared by all files in the slice, such as `2024/01/31`."""
        segments = f"{self.start.year:04}/{self.start:%m/%d/%H}".split("/")
        return "/".join(segments[: DEPTHS.index(self.depth) + 1])

    def rows_of(self, captures_df: DataFrame) -> DataFrame:
        """Filter to the capture rows whose path timestamp falls within the slice."""
        # This predicate is pushed down to Parquet, which skips row groups without the slice.
        contains_folder = F.col("capture_path").contains(f"{self.folder}/")
        return captures_df.filter(
            contains_folder & (slice_folder(self.depth) == self.folder)
        )


@dataclass(frozen=True)
class Hub:
    """A message hub, identified by the first two segments of an archive path."""

    namespace: str
    entity: str

    def __post_init__(self):
        if not self.namespace or not self.entity:
            raise InvalidLaunch(
                "bad_location", "a namespace and an entity are both needed"
            )

    @property
    def name(self) -> str:
        return f"{self.namespace}/{self.entity}"

    def lower(self) -> "Hub":
        return Hub(self.namespace.lower(), self.entity.lower())

    def folders(self, time_slice: TimeSlice) -> str:
        """Return the slice's directory pattern across hub partitions (see `matches_pattern`)."""
        return f"{self.name}/*/{time_slice.folder}"

    def files(self, time_slice: TimeSlice) -> str:
        """Return a path pattern matching the slice's capture files."""
        num_wildcards = _TIME_LEVELS - DEPTHS.index(time_slice.depth) - 1
        return self.folders(time_slice) + "/*" * num_wildcards


def path_folder(depth: str) -> Column:
    """Extract the date segments of `capture_path` down to `depth`, without validating them."""
    time_path = F.substring_index("capture_path", "/", -_TIME_LEVELS)
    return F.substring_index(time_path, "/", DEPTHS.index(depth) + 1)


@built_once
def slice_folder(depth: str) -> Column:
    """Return each capture row's `TimeSlice.folder`, or null if its path has no valid timestamp."""
    return F.when(folder_time().isNotNull(), path_folder(depth))


def slice_starts(hour_start: Column) -> dict[str, Column]:
    """Map each depth to the start of the slice containing the hour beginning at `hour_start`."""
    day = day_of(hour_start)
    start_dates = {
        "year": F.trunc(day, "year"),
        "month": F.trunc(day, "month"),
        "day": day,
    }
    return {
        **{depth: day_start(date) for depth, date in start_dates.items()},
        "hour": hour_start,
    }


def coalesce_slices(slices: Iterable[TimeSlice]) -> list[TimeSlice]:
    """Merge slices into the fewest that cover the same time, e.g. a day's 24 hours into one day."""
    merged = set(slices)
    for parent_depth, depth in reversed(list(pairwise(DEPTHS))):
        starts = [
            time_slice.start for time_slice in merged if time_slice.depth == depth
        ]
        for parent in {TimeSlice.holding(start, parent_depth) for start in starts}:
            children = TimeSlice.holding(parent.start, depth).until(
                parent.following.start
            )[:-1]
            if merged.issuperset(children):
                merged = merged.difference(children) | {parent}
    return sorted(merged)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Validate a DataFrame of launch requests using the rules of `TimeSlice.parse` and `Hub`.

    Adds an `error` column and populates `slice_folder`, `path_pattern`, `partition_key` and
    `date_dir` where `error` is null. The hub name is lowercased for the CDC job.
    """
    utc_text = F.concat(
        null_unless_matches(F.col("slice_text"), _SLICE_PATTERN), F.lit(" Z")
    )
    is_valid_timestamp = F.try_to_timestamp(
        utc_text, F.lit("yyyy-M-d H:m:s X")
    ).isNotNull()
    num_segments = F.nullif(
        F.array_position(F.lit(list(DEPTHS)), F.col("slice_depth")), F.lit(0)
    )
    num_segments = num_segments.cast("int")
    hub = F.concat(
        null_if_empty("hub_namespace"), F.lit("/"), null_if_empty("hub_entity")
    )
    error = (
        F.when(~is_valid_timestamp, "bad_slice")
        .when(num_segments.isNull(), "bad_depth")
        .when(hub.isNull(), "bad_location")
    )
    padded_text = F.regexp_replace("slice_text", r"\b(\d)\b", "0$1")
    date_segments = F.slice(F.split(padded_text, "[- :]"), 1, len(DEPTHS))
    folder = F.array_join(F.slice(date_segments, 1, num_segments), "/")
    derived_columns = {
        "slice_folder": folder,
        "path_pattern": F.concat(
            F.when(F.col("job_name") == "cdc", F.lower(hub)).otherwise(hub),
            F.lit("/*/"),
            folder,
            F.repeat(F.lit("/*"), _TIME_LEVELS - num_segments),
        ),
        "partition_key": F.translate("slice_text", "- :", ""),
        "date_dir": F.array_join(date_segments, "/"),
    }
    is_valid = F.col("error").isNull()
    return requests.withColumn("error", error).withColumns(
        {name: F.when(is_valid, value) for name, value in derived_columns.items()}
    )


def translate_pattern(pattern: str, escape: Callable[[str], str], wildcard: str) -> str:
    """Convert a path pattern to a glob or regex. Only a segment equal to `*` is a wildcard."""
    return "/".join(
        wildcard if segment == "*" else escape(segment)
        for segment in pattern.split("/")
    )


def matches_pattern(path: Column, pattern: Column) -> Column:
    """Check whether `path` matches `pattern`, where a `*` segment matches any single segment."""
    segment_matches = F.zip_with(
        F.split(path, "/"),
        F.split(pattern, "/"),
        lambda segment, expected: segment.isNotNull()
        & ((expected == "*") | (expected == segment)),
    )
    return F.forall(segment_matches, lambda is_match: is_match.eqNullSafe(True))
