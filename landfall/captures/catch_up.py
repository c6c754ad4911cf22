"""Plan backfill runs for tables left incomplete by missed or out-of-order load requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import HOUR, folder_time, period_number
from landfall.operators.changes import is_accepted, read_changes, route_envelopes
from landfall.plans.feeds import Feeds
from landfall.plans.slices import DEPTHS, path_folder, resolve_requests
from landfall.storage import materialize
from landfall.web.load import EVENT_TABLE

_SOURCE = ["job_name", "hub_namespace", "hub_entity"]
_TABLE = [*_SOURCE, "target"]
_SLICES = ["slice_text", "slice_depth", "last_slice_text"]


def catch_up_launches(
    requests: DataFrame, changes: DataFrame, events: DataFrame, feeds: Feeds
) -> DataFrame:
    """Return the backfill requests to run, in request id order, after `requests`.

    After the backfill, each table has every row that daily loads would have produced, with no new
    duplicates. Planning is per table, since a reload deletes hours from one target that the others
    retain; each request lists the `targets` it may write to.

    - Hours before a target's latest reload are skipped.
    - If part of that reload is missing, a single request covers every day from the reload through
      `last_slice_text`, so the write that deletes the later rows also restores them.
    - Other missing hours are coalesced into the coarsest slice whose hours are all missing.

    `requests` may also include those two columns, so replanning after a backfill returns no rows.
    """
    hours = _with_last_load_request(
        materialize(_get_hourly_table_stats(changes, events, feeds)), requests
    )
    # These windows have one row per hour, so their size is bounded by the time range.
    table_window = Window.partitionBy(*_TABLE)
    day = _format_slice_start("day")
    has_reload = F.col("reloads")
    last_reload_id = F.max(F.when(has_reload, F.col("loaded_by"))).over(table_window)
    is_present = F.col("loaded_by") >= F.coalesce(last_reload_id, "loaded_by")
    is_required = day >= F.coalesce("reload_day", day)
    is_missing = F.col("is_missing")
    flagged_df = hours.withColumn(
        "reload_day", F.max(F.when(has_reload, day)).over(table_window)
    ).withColumn("is_missing", is_required & ~is_present.eqNullSafe(True))
    reload_launch = F.when(
        is_required & F.bool_or(is_missing & has_reload).over(table_window),
        _build_launch_struct(F.col("reload_day"), "day", F.max(day).over(table_window)),
    )
    slice_launches = (
        F.when(
            F.bool_and(is_missing).over(
                Window.partitionBy(*_TABLE, _format_slice_start(depth))
            ),
            _build_launch_struct(
                _format_slice_start(depth), depth, _format_slice_start(depth)
            ),
        )
        for depth in DEPTHS
    )
    targets = F.sort_array(F.collect_set("target"))
    launches = (
        flagged_df.withColumn("launch", F.coalesce(reload_launch, *slice_launches))
        .filter("launch IS NOT NULL")
        .groupBy(*_SOURCE, *(f"launch.{name}" for name in _SLICES))
        .agg(targets.alias("targets"), F.sum("rows").alias("row_count"))
    )
    last_id = requests.agg(F.zeroifnull(F.max("request_id"))).scalar()
    row_number = F.row_number().over(Window.orderBy(*_SOURCE, *_SLICES))
    return launches.select((last_id + row_number).alias("request_id"), "*")


def _get_hourly_table_stats(
    changes: DataFrame, events: DataFrame, feeds: Feeds
) -> DataFrame:
    """Return the row count (`rows`) and reload flag (`reloads`) per table and loadable hour."""
    routed = route_envelopes(read_changes(changes, feeds.tables), feeds).filter(
        is_accepted()
    )
    rows = routed.select(
        F.lit("cdc"), "capture_path", "target_table", "operation"
    ).union(events.select(F.lit("web"), "capture_path", F.lit(EVENT_TABLE), F.lit("")))
    file_stats = (
        rows.toDF("job_name", "capture_path", "target", "operation")
        .groupBy("job_name", "capture_path", "target")
        .agg(
            F.count("*").alias("rows"),
            F.expr("bool_or(operation = 'REFRESH') AS reloads"),
        )
    )
    path_parts = F.split("capture_path", "/")
    hub = F.substring_index("capture_path", "/", 2)
    # The CDC job lowercases its hub name, so it can only load lowercase hub paths.
    is_loadable = F.col("capture_path").rlike(r"\A[^/]+/[^/]+(?:/[^/]*){7}\z") & (
        (F.col("job_name") == "web") | (hub == F.lower(hub))
    )
    return (
        with_columns_computed_once(
            file_stats.filter(is_loadable), hour=period_number(folder_time(), HOUR)
        )
        .dropna(subset="hour")
        .withColumns({"hub_namespace": path_parts[0], "hub_entity": path_parts[1]})
        .groupBy(*_TABLE, "hour", path_folder("hour").alias("folder"))
        .agg(F.sum("rows").alias("rows"), F.bool_or("reloads").alias("reloads"))
    )


def _with_last_load_request(hours: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `loaded_by`: the id of the last request that loaded the hour into the table, or null."""
    optional_cols = {"last_slice_text": "string", "targets": "array<string>"}
    missing_cols = {
        name: F.lit(None).cast(optional_cols[name])
        for name in optional_cols.keys() - requests.columns
    }
    request_ranges = (
        resolve_requests(requests.withColumns(missing_cols))
        .withColumn("first_hour", _slice_hour_range()[0])
        .withColumn("slice_text", F.coalesce("last_slice_text", "slice_text"))
        .transform(resolve_requests)
        .withColumn("last_hour", _slice_hour_range()[1])
        .filter("first_hour <= last_hour")
    )
    pattern_parts = F.split("path_pattern", "/")
    loaded_hours = request_ranges.select(
        "request_id",
        "targets",
        F.col("job_name").alias("job"),
        pattern_parts[0].alias("namespace"),
        pattern_parts[1].alias("entity"),
        F.explode(F.sequence("first_hour", "last_hour")).alias("loaded_hour"),
    )
    join_condition = F.expr(
        "job = job_name AND loaded_hour = hour AND namespace IN (hub_namespace, '*') "
        "AND entity IN (hub_entity, '*') AND (targets IS NULL OR array_contains(targets, target))"
    )
    joined = hours.join(loaded_hours, join_condition, "left")
    return joined.groupBy(hours.columns).agg(F.max("request_id").alias("loaded_by"))


def _slice_hour_range() -> tuple[Column, Column]:
    """Return the first and last epoch hour of a resolved request's slice."""
    date_parts = F.split("slice_folder", "/").cast("array<int>")
    year, month, day, hour = (F.get(date_parts, i) for i in range(len(DEPTHS)))
    first_day = F.make_date(
        year, F.coalesce(month, F.lit(1)), F.coalesce(day, F.lit(1))
    )
    month_end = F.last_day(F.make_date(year, F.coalesce(month, F.lit(12)), F.lit(1)))
    last_day = F.when(day.isNull(), month_end).otherwise(first_day)
    return (
        F.unix_date(first_day) * 24 + F.coalesce(hour, F.lit(0)),
        F.unix_date(last_day) * 24 + F.coalesce(hour, F.lit(23)),
    )


def _format_slice_start(depth: str) -> Column:
    """Truncate an hourly `folder` to `depth` and format it as a load request timestamp."""
    num_parts = DEPTHS.index(depth) + 1
    date_parts = [F.split("folder", "/")[i] for i in range(num_parts)]
    return F.format_string(
        "%s-%s-%s %s:00:00",
        *date_parts,
        *map(F.lit, ("", "01", "01", "00")[num_parts:]),
    )


def _build_launch_struct(first_slice: Column, depth: str, last_slice: Column) -> Column:
    return F.struct(
        *(
            col.alias(name)
            for col, name in zip((first_slice, F.lit(depth), last_slice), _SLICES)
        )
    )
