"""Version history and point-in-time joins for source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import commit_time
from landfall.operators.logs import last_rows, log_position
from landfall.operators.ordered import (
    count_before,
    add_running_aggregates,
    following,
    max_before,
    last_non_null_before,
)
from landfall.plans.feeds import Feed


def build_version_history(log: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of each key, with its validity interval.

    A version ends when the key is deleted or any of its values changes. Rows without a commit
    time or a change sequence cannot be ordered in the history and are skipped.
    """
    valid_log = log.filter("commit_time IS NOT NULL AND change_sequence <> ''")
    changes = last_rows(valid_log, F.col("change_sequence").alias("step")).select(
        "row_key",
        "step",
        F.struct("is_live", "cells").alias("row"),
        commit_time().alias("time"),
    )
    with_previous = add_running_aggregates(
        changes, ["row_key"], ["step"], earlier=last_non_null_before("row")
    )
    transitions = with_previous.filter(
        ~F.col("row").eqNullSafe(F.col("earlier"))
    ).select("row_key", "step", "row.*", "time")
    versions = add_running_aggregates(
        transitions,
        ["row_key"],
        ["step"],
        older=count_before("is_live"),
        valid_to=following("time"),
    )
    return versions.filter("is_live").select(
        *feed.named_cells(),
        (F.col("older") + 1).alias("version_no"),
        F.col("time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def join_state_as_of(
    df: DataFrame, key_col: str, time_col: str, log: DataFrame
) -> DataFrame:
    """As-of join each distinct row to the state of its `key_col` at `time_col`, added as `cells`.

    `cells` is null if the key had no state at that time. Both sides are unioned and ordered per
    key instead of joined, so a hot key costs the sum of its rows and versions, not their product.
    """
    changes = (
        with_columns_computed_once(log, time=F.col("commit_time"))
        .dropna(subset="time")
        .groupBy("row_key", "time")
        .agg(F.max(log_position()).alias("change"))
    )
    left_rows = df.distinct().select(
        F.col(key_col).alias("row_key"),
        F.col(time_col).alias("time"),
        F.struct("*").alias("asker"),
    )
    # Changes have a null `asker` and nulls sort first, so a change at the same timestamp matches.
    with_last_change = add_running_aggregates(
        changes.unionByName(left_rows, allowMissingColumns=True),
        keys=["row_key"],
        order=["time", "asker"],
        last=max_before("change"),
    )
    cells = F.when(F.col("last.is_live"), F.col("last.cells"))
    return with_last_change.filter("asker IS NOT NULL").select(
        "asker.*", cells.alias("cells")
    )
