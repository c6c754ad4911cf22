"""Train a domain classifier on labelled documents and predict per-document domain probabilities."""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import iter_utf8_bytes
from landfall.llm.classifier import (
    BUCKET_BITS,
    FeatureBag,
    Classifier,
    Sample,
    fit_classifier,
    sample_labelled_texts,
)
from landfall.llm.frames import materialize, select_texts

# The first buckets are reserved for the 256 byte values and three binned text statistics.
_NUM_BINS = 16
_FIRST_WORD_BUCKET = 256 + 3 * _NUM_BINS
_SIGN_WEIGHT = 0.3

# A word is informative if its G statistic exceeds this threshold, which rarely happens by chance.
_INFORMATIVE_THRESHOLD = 14.0

_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class DomainModel:
    """A classifier, its mask of informative word buckets, and log priors relative to its sample."""

    classifier: Classifier
    is_telling: np.ndarray
    log_prior: np.ndarray


def fit_domain_model(
    docs: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4_500,
    sample_bytes: int = 32 << 20,
) -> DomainModel:
    """Fit a model on at most `sample_rows` labelled texts totalling at most `sample_bytes`.

    `labels_df` has (doc_id, domain) rows. Rows with a null or no matching document are dropped.
    """
    labels_df = labels_df.select("doc_id", F.col("domain").alias("label")).distinct()
    matched_labels_df = materialize(
        labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = sample_labelled_texts(matched_labels_df, docs, sample_rows, sample_bytes)
    is_informative = _select_informative_buckets(sample)
    classifier = fit_classifier(
        sample,
        lambda text: [_extract_features(text.encode(), is_informative)],
        epochs=15,
        rate=1.0,
    )
    inverse_sampling_rates = [
        sample.totals[label] / len(texts) for label, texts in sample.texts.items()
    ]
    return DomainModel(classifier, is_informative, np.log(inverse_sampling_rates))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each row's doc_id, n_tokens (words plus an end token) and `posteriors` by domain."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts, probabilities = [], []
            for text in iter_utf8_bytes(batch["text"]):
                bag = _extract_features(text, model.is_telling)
                token_counts.append(bag.size + 1)
                probabilities.append(
                    model.classifier.probabilities(bag, model.log_prior)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(token_counts, pa.int64()),
                    "shares": pa.array(probabilities, pa.list_(pa.float64())),
                }
            )

    domains = F.lit(model.classifier.labels).cast("array<string>")
    return (
        select_texts(docs)
        .mapInArrow(classify, "doc_id bigint, n_tokens bigint, shares array<double>")
        .select(
            "doc_id",
            "n_tokens",
            F.map_from_arrays(domains, "shares").alias("posteriors"),
        )
    )


def _select_informative_buckets(sample: Sample) -> np.ndarray:
    """Return a mask of word buckets that vary by domain under a G-test. The rest only add noise."""
    observed = np.zeros((len(sample.texts), 1 << BUCKET_BITS))
    for text, label in sample.part(held_back=False):
        observed[label, _word_buckets(text.encode())] += 1
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        1, observed.sum()
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=0) > _INFORMATIVE_THRESHOLD


def _extract_features(text: bytes, is_informative: np.ndarray) -> FeatureBag:
    """Extract byte frequencies, length, word length, duplicate line ratio and informative words."""
    n_words = len(text.split())
    lines = text.splitlines()
    if not n_words:
        return FeatureBag(np.zeros(0, np.int64), np.zeros(0, np.float32), 0)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8)) / len(text)
    byte_buckets = np.flatnonzero(byte_freqs)
    repetition_bin = (len(lines) - len(set(lines))) * _NUM_BINS // len(lines)
    bins = np.minimum(
        [n_words.bit_length(), len(text) // n_words, repetition_bin], _NUM_BINS - 1
    )
    word_buckets = _word_buckets(text)
    buckets = np.concatenate(
        [
            256 + _NUM_BINS * np.arange(3) + bins,
            word_buckets[is_informative[word_buckets]],
        ]
    )
    buckets, counts = np.unique(buckets, return_counts=True)
    weights = np.concatenate(
        [np.sqrt(byte_freqs[byte_buckets]), _SIGN_WEIGHT * np.sqrt(counts)]
    )
    return FeatureBag(
        np.concatenate([byte_buckets, buckets]), weights.astype(np.float32), n_words
    )


def _word_buckets(text: bytes) -> np.ndarray:
    words = text.lower().translate(None, _PUNCTUATION).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    return _FIRST_WORD_BUCKET + hashes % ((1 << BUCKET_BITS) - _FIRST_WORD_BUCKET)
