"""Score texts with a unigram model and add-one smoothing, as a baseline for other models."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import run_offsets, concat_ranges, split_words
from landfall.llm.frequencies import (
    MAX_FREQUENT_UNITS,
    Frequencies,
    count_units,
    sum_prices,
)

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""


def count_words(docs: DataFrame, max_frequent: int = MAX_FREQUENT_UNITS) -> Frequencies:
    """Count tokens across all rows: ASCII-lowercased words plus one end-of-text token per row."""
    return count_units(docs, _tokenize, "string", max_frequent)


def compute_unigram_scores(docs: DataFrame, frequencies: Frequencies) -> DataFrame:
    """Return n_tokens, n_known and the log-likelihood `score` for each doc_id.

    `score` is the sum of log10((c + 1) / (N + V + 1)), where c is a token's count, N the total
    token count and V the vocabulary size. A null text is treated as empty and has only the
    end-of-text token. Rows are deduplicated with `one_per_id`; other columns are ignored.
    """
    log_denominator = math.log10(frequencies.total + frequencies.distinct + 1)

    def score_tokens(tokens: DataFrame) -> DataFrame:
        count = F.zeroifnull("count")
        return tokens.join(frequencies.counts, "unit", "left").select(
            "unit",
            "uses",
            (F.log10(count + 1) - log_denominator).alias("price"),
            (count > 0).alias("known"),
        )

    return sum_prices(docs, frequencies, score_tokens).toDF(
        "doc_id", "n_tokens", "n_known", "score"
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words = split_words(pc.ascii_lower(texts))
    lengths = words.value_lengths().to_numpy() + 1
    offsets = run_offsets(lengths)
    indices = concat_ranges(words.offsets.to_numpy()[:-1], lengths)
    indices[offsets[1:] - 1] = len(words.values)
    tokens = pa.concat_arrays([words.values, pa.array([_END_TOKEN], words.values.type)])
    return pa.ListArray.from_arrays(offsets, tokens.take(indices))
