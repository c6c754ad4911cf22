"""CDC delivery checks: duplicates, ordering, lost changes and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.cells import has_value
from landfall.functions.expressions import null_if_empty, with_columns_computed_once
from landfall.functions.times import commit_time, enqueue_time, folder_hour, hour_start
from landfall.operators.changes import (
    DATA_ONLY,
    NO_IMAGES,
    column_keys,
    read_changes,
    row_key,
)
from landfall.operators.ordered import (
    add_running_aggregates,
    max_before,
    last_non_null_before,
)
from landfall.plans.feeds import Feeds
from landfall.sources.captures import MESSAGE_ID, arrival_order

LATE_AFTER_MS = 5 * 60 * 1000

_HAS_SEQUENCE = "change_sequence <> ''"
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def deduplicate_changes(changes: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the first message for each change, with `extra_cols` and a `copies` count.

    The deduplication key is the source table and change sequence. Reload rows have no sequence,
    so they are deduplicated by message id instead.
    """
    sequence = null_if_empty("change_sequence")
    fallback_key = [F.when(sequence.isNull(), F.col(name)) for name in MESSAGE_ID]
    keyed_df = changes.select(
        "source_table",
        F.struct(sequence, *fallback_key).alias("change"),
        F.struct(
            arrival_order().alias("arrival"), "change_sequence", *extra_cols
        ).alias("copy"),
    )
    grouped = keyed_df.groupBy("source_table", "change").agg(
        F.min("copy").alias("first"), F.count("*").alias("copies")
    )
    message_id_cols = [f"first.arrival.{name}" for name in MESSAGE_ID]
    return grouped.select(*message_id_cols, "source_table", "first.*", "copies").drop(
        "arrival"
    )


def summarize_transactions(captures: DataFrame) -> DataFrame:
    """Return one row per source transaction. If `hour_count` > 1, it spans several hourly loads."""
    raw_changes = read_changes(captures, images=NO_IMAGES)
    changes = deduplicate_changes(
        raw_changes, "transaction_id", folder_hour().alias("hour")
    )
    sequence = null_if_empty("change_sequence")
    # Table names, hub partitions and hours have low cardinality, so the collected sets stay small.
    return (
        changes.filter(F.col("transaction_id") != "")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("change_count"),
            F.sort_array(F.collect_set("source_table")).alias("source_tables"),
            F.min(sequence).alias("first_sequence"),
            F.max(sequence).alias("last_sequence"),
            F.size(F.collect_set("hub_partition"))
            .cast("bigint")
            .alias("partition_count"),
            F.size(F.collect_set("hour")).cast("bigint").alias("hour_count"),
        )
    )


def find_chain_breaks(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Find changes inconsistent with the row's previous change, indicating a lost change."""
    operation = F.col("operation")
    was_deleted = F.col("last.operation") == "DELETE"
    changes = deduplicate_changes(
        read_changes(captures, feeds.tables).filter(_HAS_SEQUENCE),
        row_key(feeds).alias("row_key"),
        "operation",
        _encode_column_values(F.col("data"), feeds).alias("after"),
        F.when(
            operation == "UPDATE", _encode_column_values(F.col("before"), feeds)
        ).alias("before"),
    )
    changes_with_prev = add_running_aggregates(
        changes.filter(has_value(F.col("row_key"))).drop(*MESSAGE_ID, "copies"),
        keys=["source_table", "row_key"],
        order=["change_sequence"],
        last=last_non_null_before(F.struct("change_sequence", "operation", "after")),
    )
    mismatches = F.zip_with(
        "before", "last.after", lambda before, prev_after: before != prev_after
    )
    problem = (
        F.when((operation == "INSERT") & ~was_deleted, "insert_on_live")
        .when((operation != "INSERT") & was_deleted, "change_after_delete")
        .when(F.array_contains(mismatches, True), "before_mismatch")
    )
    return (
        with_columns_computed_once(changes_with_prev, problem=problem)
        .select(
            "source_table",
            "row_key",
            "change_sequence",
            F.col("last.change_sequence").alias("previous_sequence"),
            "problem",
        )
        .dropna(subset="problem")
    )


def find_out_of_order_changes(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Find messages that arrived at the hub after a newer change to the same row."""
    changes = read_changes(captures, feeds.tables, images=DATA_ONLY).filter(
        _HAS_SEQUENCE
    )
    messages = changes.select(
        "source_table",
        row_key(feeds).alias("row_key"),
        "change_sequence",
        arrival_order().alias("at"),
    )
    running_max_df = add_running_aggregates(
        messages.filter(has_value(F.col("row_key"))).distinct(),
        keys=["source_table", "row_key"],
        order=["at"],
        newest_seen=max_before("change_sequence"),
    )
    return running_max_df.filter("change_sequence < newest_seen").select(
        *(f"at.{name}" for name in MESSAGE_ID),
        "source_table",
        "row_key",
        "change_sequence",
        "newest_seen",
    )


def hourly_lag(captures: DataFrame) -> DataFrame:
    """Summarize commit-to-enqueue lag per source table and commit hour."""
    return (
        _compute_message_lags(captures)
        .groupBy("source_table", hour_start("committed").alias("commit_hour"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("mean_lag_ms"),
            F.count_if(F.col("lag_ms") > LATE_AFTER_MS).alias("late_count"),
        )
    )


def lag_quantiles(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 lag per table, with relative rank error up to 1 / `accuracy`."""
    quantiles = F.percentile_approx("lag_ms", list(_QUANTILES.values()), accuracy)
    return (
        _compute_message_lags(captures)
        .groupBy("source_table")
        .agg(
            F.count("*").alias("message_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _compute_message_lags(captures: DataFrame) -> DataFrame:
    """Compute each message's lag, which can be negative if the source clock is ahead."""
    changes = read_changes(captures, images=NO_IMAGES)
    timestamped_df = with_columns_computed_once(
        changes, committed=commit_time(), enqueued=enqueue_time()
    )
    lag_ms = F.unix_millis("enqueued") - F.unix_millis("committed")
    lags = timestamped_df.select(
        *MESSAGE_ID, "source_table", "committed", lag_ms.alias("lag_ms")
    )
    return lags.dropna(subset="lag_ms").distinct()


def _encode_column_values(image: Column, feeds: Feeds) -> Column:
    """Encode each configured column as null if missing, '' if JSON null, or '=' plus its value."""

    def encode_value(key: Column) -> Column:
        null_or_missing = F.when(F.map_contains_key(image, key), "")
        return F.coalesce(F.concat(F.lit("="), image[key]), null_or_missing)

    return F.transform(column_keys(feeds), encode_value)
