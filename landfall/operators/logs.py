"""Reconstruct row state from a source-image table, which is an append-only change log.

A row key's *state* is its latest row in log order; it has no state if that row is deleted. State
is computed with an aggregation, so map-side partial aggregation keeps hot keys from causing skew.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.cells import has_value
from landfall.functions.times import commit_time

# A cancelling row has the same sequence as its update. It sorts first so the live row is latest.
LOG_ORDER = {
    "change_sequence": "string",
    "is_live": "boolean",
    "cells": "array<string>",
    "commit_text": "string",
}


def as_log(images: DataFrame, *kept: str) -> DataFrame:
    """Return the image rows that have a `row_key`, with the `LOG_ORDER` columns and `commit_time`."""
    log = images.selectExpr(
        "target_table",
        "cells[0] AS row_key",
        "audit_msg_changeSequence AS change_sequence",
        "isDeleted IS DISTINCT FROM 'true' AS is_live",
        "cells",
        "audit_msg_timestamp AS commit_text",
        "audit_eventhub_EnqueuedTimeUtc AS enqueued_time_utc",
        *kept,
    )
    return log.filter(has_value(F.col("row_key"))).withColumn(
        "commit_time", commit_time()
    )


def log_position(*tie_breakers: str | Column) -> Column:
    """Return a struct that sorts rows in log order and contains all state fields."""
    return F.struct(*LOG_ORDER, *tie_breakers)


def last_rows(log: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Return the latest row, live or deleted, per target table, row key and `extra_keys`."""
    latest = log.groupBy("target_table", "row_key", *extra_keys).agg(
        F.max(log_position()).alias("last")
    )
    return latest.select("*", "last.*").drop("last")


def get_current_states(log: DataFrame) -> DataFrame:
    return last_rows(log).filter("is_live")


def cells_as_of(as_of: datetime) -> Column:
    """Return an aggregate for a key's cells at commit time `as_of`, or null if it had no state."""
    latest = F.max(F.when(F.col("commit_time") <= as_of, log_position()))
    return F.when(latest["is_live"], latest["cells"])
