"""Skew-resistant running aggregates over a key's preceding or following rows.

A window partitioned by key sorts each key in a single task, and one policy or visitor can account
for a third of a table. Instead, rows are range-partitioned into chunks of similar size, so a hot
key spans many chunks, and the window runs within each chunk. Only the key at a chunk boundary can
continue into the next chunk, so one small carry-over row per chunk is enough to merge the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.storage import Scratch

_CHUNK = "_chunk"
_KEY = "_key"
_POSITION = "_position"
_CARRIED = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a key's preceding rows, or its following rows if `ahead`.

    `combine` merges two partial aggregates, either of which may be null.
    """

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def last_non_null_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the previous non-null value. Wrap it in a struct to include nulls."""
    return RunningAggregate(
        _tag_with_position(value),
        F.max,
        lambda local, carry: F.greatest(local, carry)["value"],
    )


def following(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the next non-null value."""
    return RunningAggregate(
        _tag_with_position(value),
        F.min,
        lambda local, carry: F.least(local, carry)["value"],
        ahead=True,
    )


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(_to_column(value), F.max, F.greatest)


def max_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(_to_column(value), F.max, F.greatest, ahead=True)


def count_before(condition: Column | str) -> RunningAggregate:
    value = _to_column(condition).cast("bigint")
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. `order` must be unique within a key; nulls sort first.

    Spark samples `df` to choose the range boundaries, so pass the output of an aggregation rather
    than an expensive projection, which would be computed twice.
    """
    chunked = df.repartitionByRange(*keys, *order).withColumn(
        _CHUNK, F.spark_partition_id()
    )
    # Materialize so that every downstream read sees the same chunk boundaries.
    materialized, metrics = Scratch(df.sparkSession, "chunks").hold_measuring(
        chunked, cuts=F.max(_CHUNK)
    )
    keyed = materialized.withColumns(
        {_KEY: F.struct(*keys), _POSITION: F.struct(*order)}
    )
    result = chunks = keyed.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    for ahead in sorted({agg.ahead for agg in aggregates.values()}):
        window_aggs = {
            name: agg for name, agg in aggregates.items() if agg.ahead == ahead
        }
        chunk_window = (
            Window.partitionBy(_CHUNK, *keys)
            .orderBy(*map(F.desc if ahead else F.asc, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        result = result.withColumns(
            {
                name: agg.aggregate(name).over(chunk_window)
                for name, agg in window_aggs.items()
            }
        )
        carry = dict.fromkeys(window_aggs, F.lit(None))
        if metrics["cuts"]:
            # Safe to broadcast: one row per boundary, so bounded by the shuffle partition count.
            carry_df = F.broadcast(_compute_carry_over(chunks, window_aggs, ahead))
            result, carry = result.join(carry_df, [_CHUNK, _KEY], "left"), F.col(
                _CARRIED
            )
        result = result.withColumns(
            {
                name: agg.combine(F.col(name), carry[name])
                for name, agg in window_aggs.items()
            }
        ).drop(_CARRIED)
    return result.select(*df.columns, *aggregates)


def _compute_carry_over(
    chunks: DataFrame, aggregates: dict[str, RunningAggregate], ahead: bool
) -> DataFrame:
    """Return the boundary key and its running aggregates that each chunk gets from its neighbour.

    Range boundaries are sampled from actual rows, so there are no empty intermediate chunks.
    """
    pick_boundary, direction, step = (
        (F.min_by, F.desc, -1) if ahead else (F.max_by, F.asc, 1)
    )
    totals = chunks.groupBy(_CHUNK, _KEY).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    boundaries = totals.groupBy(_CHUNK).agg(
        pick_boundary(F.struct(_KEY, *aggregates), _KEY).alias("edge")
    )
    running_window = Window.partitionBy(_KEY).orderBy(direction(_CHUNK))
    running_columns = [
        agg.aggregate(name).over(running_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return boundaries.select(_CHUNK, "edge.*").select(
        (F.col(_CHUNK) + step).alias(_CHUNK),
        _KEY,
        F.struct(*running_columns).alias(_CARRIED),
    )


def _tag_with_position(value: Column | str) -> Column:
    value = _to_column(value)
    return F.when(value.isNotNull(), F.struct(_POSITION, value.alias("value")))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
