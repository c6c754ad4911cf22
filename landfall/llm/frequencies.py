"""Count the units of a corpus, such as words, and sum per-unit scores (`price`) for each text.

The frequency table grows with the corpus, so it stays distributed. Only the scores of a bounded
number of frequent units are sent to the tasks. This map-side lookup covers most of each text, and
only the remaining rare units need a shuffle join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import rebatch_by_bytes
from landfall.llm.frames import (
    salted_join,
    one_per_id,
    materialize,
    materialize_with_metric,
    stored,
    select_texts,
)

MAX_FREQUENT_UNITS = 500_000

_TEXT_BATCH_BYTES = 2 << 20

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Frequencies:
    """The materialized (unit, count) rows of a corpus, and the tokenizer that produced the units.

    `total` sums the counts, `distinct` counts the units, and `frequent` has the top rows by count.
    """

    split: Splitter
    counts: DataFrame
    frequent: DataFrame
    total: int
    distinct: int


def count_units(
    docs: DataFrame, split: Splitter, unit_type: str, max_frequent: int
) -> Frequencies:
    """Tokenize each row's text with `split` and count the units, of SQL type `unit_type`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            unit_counts = pc.value_counts(split(batch["text"]).values)
            yield pa.record_batch(unit_counts.flatten(), ["unit", "count"])

    partial_counts_df = select_texts(docs).mapInArrow(
        count_batches, f"unit {unit_type}, count bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("unit").agg(F.sum("count").alias("count"))
    )
    # Counts are 64-bit integers, so this log-scale histogram has at most 256 bins.
    histogram_df = counts_df.groupBy(F.floor(4 * F.log2("count")).alias("band")).agg(
        F.count("*"), F.sum("count"), F.max("count")
    )
    n_distinct = total = max_rare_count = 0
    for _, n_units, n_occurrences, max_count in sorted(
        histogram_df.collect(), reverse=True
    ):
        n_distinct = n_distinct + n_units
        total = total + n_occurrences
        if n_distinct > max_frequent:
            max_rare_count = max(max_rare_count, max_count)
    frequent_df = counts_df.filter(F.col("count") > max_rare_count)
    return Frequencies(split, counts_df, frequent_df, total, n_distinct)


@stored
def sum_prices(
    docs: DataFrame, frequencies: Frequencies, priced: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return n_units, n_known (in-vocabulary units) and `total` (the sum of scores) per doc_id.

    `priced` adds a `price` score and a `known` flag to (unit, uses) rows. Every text must contain
    at least one unit.
    """
    partial_scores_df = materialize(_score_frequent_units(docs, frequencies, priced))
    rare_units_df = partial_scores_df.select("doc_id", F.explode("rare").alias("unit"))
    lookup_df, total_uses = materialize_with_metric(
        priced(rare_units_df.groupBy("unit").agg(F.count("*").alias("uses"))),
        F.sum("uses"),
    )
    rare_scores_df = salted_join(
        rare_units_df, lookup_df, "unit", total_uses, salt_from=["doc_id"]
    ).select("doc_id", F.lit(0), F.col("known").cast("bigint"), "price")
    agg_exprs = [F.sum(name).alias(name) for name in ("n_units", "n_known", "total")]
    return (
        partial_scores_df.drop("rare")
        .union(rare_scores_df)
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )


def _score_frequent_units(
    docs: DataFrame, frequencies: Frequencies, priced: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like `sum_prices`, but score only the frequent units and list the others in `rare`."""
    lookup_table = (
        priced(frequencies.frequent.toDF("unit", "uses"))
        .select("unit", "price")
        .toArrow()
    )
    frequent_units = lookup_table["unit"].combine_chunks()
    scores = np.append(lookup_table["price"].to_numpy(), 0.0)
    split = frequencies.split

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            units = split(batch["text"])
            offsets = units.offsets.to_numpy().astype(np.int64)
            lookup_indices = (
                pc.index_in(units.values, frequent_units)
                .fill_null(len(frequent_units))
                .to_numpy()
            )
            rare_indices = np.flatnonzero(lookup_indices == len(frequent_units))
            rare_offsets = np.searchsorted(rare_indices, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": np.diff(offsets),
                    "n_known": np.diff(offsets - rare_offsets),
                    "total": np.add.reduceat(scores.take(lookup_indices), offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, units.values.take(rare_indices)
                    ),
                }
            )

    unit_type = frequencies.counts.schema["unit"].dataType.simpleString()
    return select_texts(one_per_id(docs, "doc_id")).mapInArrow(
        score_batches,
        f"doc_id bigint, n_units bigint, n_known bigint, total double, rare array<{unit_type}>",
    )
