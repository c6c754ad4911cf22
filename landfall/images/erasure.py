"""Erase warehouse rows belonging to members who were deleted at the source."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.cells import NOT_IN_SOURCE
from landfall.operators.changes import BOTH_IMAGES, open_envelopes
from landfall.operators.events import with_texts
from landfall.operators.joins import lookup
from landfall.operators.logs import log_position
from landfall.plans.feeds import Feed
from landfall.plans.web_columns import DEFAULT_FILL_VALUE
from landfall.sinks.warehouse import Warehouse
from landfall.storage import materialize

_ID = "MEMBER_ID"
_HASH = "MEMBER_HASH"
_EVENT_HASH = "member_id_hash"

# Adds a `marks` column: an array of the member IDs and hashes that each row references.
IdentifierTagger = Callable[[DataFrame], DataFrame]


def get_deleted_member_identifiers(member_log: DataFrame, member: Feed) -> DataFrame:
    """Materialize each deleted member identifier (`mark`) with its minimum `member_id`."""
    versions = materialize(
        member_log.groupBy("row_key", member.cell(_HASH).alias("hash")).agg(
            F.max(log_position()).alias("last")
        )
    )
    deleted = (
        versions.groupBy("row_key")
        .agg(F.max("last").alias("end"))
        .filter("NOT end.is_live")
    )
    valid_hash = F.when(
        ~F.col("hash").isin("", DEFAULT_FILL_VALUE, NOT_IN_SOURCE), F.col("hash")
    )
    identifiers = versions.join(deleted, "row_key", "semi").select(
        "row_key",
        F.explode(_build_identifiers([F.col("row_key")], [valid_hash])).alias("mark"),
    )
    return materialize(
        identifiers.groupBy("mark").agg(F.min("row_key").alias("member_id"))
    )


def erase(
    warehouse: Warehouse,
    table: str,
    tagger: IdentifierTagger,
    deleted_identifiers: DataFrame,
) -> DataFrame:
    """Overwrite a table, dropping rows that match any of `deleted_identifiers`.

    Return `rows_before` and `rows_after` per `member_id`, which is null for unmatched rows.
    """

    def count_by_identifiers() -> DataFrame:
        return materialize(tagger(warehouse.read(table)).groupBy("marks").count())

    before_counts = count_by_identifiers()
    df = warehouse.read(table)
    exploded_identifiers = before_counts.select(
        "marks", F.explode("marks").alias("mark")
    )
    matches = lookup(exploded_identifiers, deleted_identifiers, ["mark"], "inner")
    matched_members = materialize(
        matches.groupBy("marks").agg(F.min("member_id").alias("member_id"))
    )
    if not matched_members.isEmpty():
        delete_flags = matched_members.select("marks", F.lit(True).alias("is_owned"))
        flagged_df = lookup(
            tagger(df).select(*df.columns, "marks"), delete_flags, ["marks"]
        )
        warehouse.overwrite_by_position(
            table, flagged_df.filter("is_owned IS NULL").select(df.columns)
        )
    after_counts = count_by_identifiers().select("marks", F.lit(0), "count")
    combined_counts = before_counts.select("marks", "count", F.lit(0)).union(
        after_counts
    )
    return (
        lookup(
            combined_counts.toDF("marks", "before", "after"), matched_members, ["marks"]
        )
        .groupBy("member_id")
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    )


def mark_columns(rows: DataFrame) -> DataFrame:
    """Tag source-image or event rows with identifiers from whichever member columns exist."""
    column_names = {name.lower() for name in rows.columns}
    ids, hashes = (
        [F.col(name) for name in candidates if name.lower() in column_names]
        for candidates in ([_ID], [_HASH, _EVENT_HASH])
    )
    return rows.withColumn("marks", _build_identifiers(ids, hashes))


def mark_changes(captures: DataFrame) -> DataFrame:
    """Tag CDC records with identifiers from both row images, regardless of table or operation."""
    ids, hashes = ([F.col(image)[key] for image in BOTH_IMAGES] for key in (_ID, _HASH))
    return open_envelopes(captures).withColumn("marks", _build_identifiers(ids, hashes))


def mark_events(captures: DataFrame) -> DataFrame:
    return with_texts(captures, [_EVENT_HASH]).withColumn(
        "marks", _build_identifiers([], [F.col("texts")[0]])
    )


def _build_identifiers(ids: Sequence[Column], hashes: Sequence[Column]) -> Column:
    columns_by_prefix = {"id:": ids, "hash:": hashes}
    identifiers = (
        F.concat(F.lit(prefix), col)
        for prefix, cols in columns_by_prefix.items()
        for col in cols
    )
    return F.array_compact(F.array(*identifiers))
