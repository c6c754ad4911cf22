"""Load updates that were quarantined because they arrived without a before image.

The data of the same row's previous change, its *predecessor*, is used as the before image.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.cells import has_value
from landfall.functions.expressions import null_if_empty
from landfall.functions.times import enqueue_time
from landfall.operators.changes import (
    DATA_ONLY,
    HEADERS,
    audit_values,
    business_date_key,
    cells_of,
    date_tokens,
    read_changes,
    row_key,
    to_table_layout,
)
from landfall.operators.joins import lookup
from landfall.operators.ordered import add_running_aggregates, last_non_null_before
from landfall.plans.feeds import Feed, Feeds
from landfall.sinks.quarantine import CHANGE_QUARANTINE
from landfall.sinks.warehouse import Warehouse
from landfall.sizing import fits_broadcast
from landfall.sources.captures import MESSAGE_ID
from landfall.storage import materialize

REPAIRABLE_REASON = "no_before_image"
ROW_KEY_COLUMNS = ["source_table", "row_key"]

_MIN_SENTINEL = -(1 << 62)


def get_sequenced_changes(changes: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the changes that have a row key, a change sequence and a business date.

    The result has the `ROW_KEY_COLUMNS`, `change_sequence`, `image`, `message` and `precedence`.
    Changes that arrived earlier have higher precedence.
    """
    key = row_key(feeds)
    enqueue_seconds = F.coalesce(F.unix_seconds(enqueue_time()), F.lit(_MIN_SENTINEL))
    has_date = F.map_contains_key("data", business_date_key(feeds))
    image = F.struct(
        cells_of(feeds).alias("cells"), _date_token(feeds).alias("business_date")
    )
    message = F.struct(
        *MESSAGE_ID, "byte_offset", "enqueued_time_utc", *HEADERS.values()
    )
    valid_changes = changes.filter(
        has_value(key) & null_if_empty("change_sequence").isNotNull() & has_date
    )
    return valid_changes.select(
        "source_table",
        key.alias("row_key"),
        "change_sequence",
        F.array(-enqueue_seconds, *(-F.col(name) for name in MESSAGE_ID)).alias(
            "precedence"
        ),
        image.alias("image"),
        message.alias("message"),
    )


def with_predecessors(changes: DataFrame) -> DataFrame:
    """Return the updates that have a predecessor, adding it as the `before` column.

    `changes` has the schema of `get_sequenced_changes`. Rows with a message are the updates; the
    rest are candidate predecessors, one per row key and change sequence. `before` structs are
    ordered so that the greatest is the best match.
    """
    candidate = F.struct("change_sequence", "precedence", "image")
    # An update sorts before the candidate with the same sequence, so it only sees lower sequences.
    return add_running_aggregates(
        changes.withColumn("is_candidate", F.isnull("message")),
        keys=ROW_KEY_COLUMNS,
        order=["change_sequence", "is_candidate"],
        before=last_non_null_before(F.when(F.col("is_candidate"), candidate)),
    ).filter("NOT is_candidate AND before IS NOT NULL")


def build_repaired_images(
    updates: DataFrame, *leading_columns: str | Column
) -> DataFrame:
    """Build one or two image rows per update from `with_predecessors`, `leading_columns` first."""
    new_image = F.col("image")
    old_image = F.col("before.image")
    is_same_date = json_tokens.same_value(
        new_image["business_date"], old_image["business_date"]
    )
    cancels = F.explode(
        F.when(is_same_date, F.lit([False])).otherwise(F.lit([False, True]))
    )
    exploded = updates.select(
        "source_table", "message.*", "image", "before", cancels.alias("cancels")
    )
    cells = F.when(F.col("cancels"), old_image["cells"]).otherwise(new_image["cells"])
    return exploded.select(*leading_columns, cells.alias("cells"), *audit_values())


def repair_updates(rejects: DataFrame, captures: DataFrame, feed: Feed) -> DataFrame:
    """Return image rows and message ids for the rejected updates that `captures` can repair.

    Rejects are deduplicated, so each message is repaired once.
    """
    feeds = Feeds([feed])
    updates, candidates = (
        get_sequenced_changes(read_changes(df, feeds.tables, images=DATA_ONLY), feeds)
        for df in (rejects.filter(F.col("reason") == REPAIRABLE_REASON), captures)
    )
    updates = materialize(updates.distinct())
    repair_keys = updates.select("row_key")
    if fits_broadcast(repair_keys):
        # Usually few keys need repair, so a broadcast semi join avoids shuffling the rest.
        candidates = candidates.join(
            F.broadcast(repair_keys.distinct()), "row_key", "semi"
        )
    earliest = F.max(F.struct("precedence", "image")).alias("first")
    deduplicated = (
        candidates.groupBy(*ROW_KEY_COLUMNS, "change_sequence")
        .agg(earliest)
        .select("*", "first.*")
    )
    changes = updates.unionByName(deduplicated.drop("first"), allowMissingColumns=True)
    return build_repaired_images(with_predecessors(changes), *MESSAGE_ID)


def replay_quarantine(
    warehouse: Warehouse,
    captures: DataFrame,
    feed: Feed,
    quarantine_table: str = CHANGE_QUARANTINE,
) -> None:
    """Append the repairable updates to the feed's target, leaving other rows in quarantine.

    The target is written first, so a replay that fails midway loses no data. Retrying it then
    writes duplicate rows, which do not affect state and which `deduplicate_table` removes.
    """
    rejects = warehouse.read(quarantine_table)
    repaired = materialize(repair_updates(rejects, captures, feed))
    warehouse.append_by_position(
        feed.target_table, to_table_layout(repaired, feed.columns)
    )
    repaired_ids = repaired.filter("isDeleted = 'false'").select(
        *MESSAGE_ID, F.lit(True).alias("done")
    )
    warehouse.save(
        quarantine_table,
        lookup(rejects, repaired_ids, MESSAGE_ID).filter("done IS NULL").drop("done"),
    )


def _date_token(feeds: Feeds) -> Column:
    """Return the business date as a typed token, reparsing only if its type is ambiguous."""
    text = F.col("data")[business_date_key(feeds)]
    string_token = F.concat(F.lit(json_tokens.of_string("")), text)
    return F.when(json_tokens.is_type_ambiguous(text), date_tokens(feeds)[0]).otherwise(
        string_token
    )
