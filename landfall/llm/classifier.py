"""A linear softmax text classifier over averaged embeddings of hashed features.

It follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The model has a
fixed size and is trained on a bounded sample, so Spark can send it to every task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import nested_literal
from landfall.llm.frames import deterministic_uniform, sanitize_text

BUCKET_BITS = 17
_WIDTH = 16
_MIN_STEPS = 2_000
_CALIBRATION_STRIDE = 5


class FeatureBag(NamedTuple):
    """A text's distinct feature buckets, their weights, and its total feature count."""

    buckets: np.ndarray
    weights: np.ndarray
    size: int


class Sample(NamedTuple):
    """A stratified sample of untruncated texts, with each label's row count before sampling."""

    texts: dict[str, list[str]]
    totals: dict[str, int]

    def part(self, held_back: bool) -> Iterator[tuple[str, int]]:
        """Yield (text, label index) from the holdout set if `held_back`, else the training set."""
        for label_index, texts in enumerate(self.texts.values()):
            for rank, text in enumerate(texts, start=1):
                if (rank % _CALIBRATION_STRIDE == 0) == held_back:
                    yield text, label_index


@dataclass(frozen=True)
class Classifier:
    """A model that scales logits by `scale` for long texts, half that at `half_size` features."""

    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    half_size: float = 1.0

    def logits(self, bag: FeatureBag) -> np.ndarray:
        return bag.weights @ self.embeddings.take(bag.buckets, axis=0) @ self.weights

    def probabilities(
        self, bag: FeatureBag, log_prior: np.ndarray | float = 0.0
    ) -> np.ndarray:
        return self.calibrated(self.logits(bag), bag.size, log_prior)

    def calibrated(
        self, logits: np.ndarray, n_features: int, log_prior: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Convert logits to calibrated probabilities for a bag of `n_features` features."""
        inverse_temperature = self.scale * n_features / (n_features + self.half_size)
        return _softmax(logits.astype(np.float64) * inverse_temperature + log_prior)


def sample_labelled_texts(
    labels_df: DataFrame, docs: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Take a stratified sample of (doc_id, label) rows and fetch texts without shuffling `docs`.

    Both limits are split evenly across labels. Null labels, null ids and empty texts are dropped,
    and texts are deduplicated. Sampling is deterministic and depends only on the ids.
    """
    labelled_df = labels_df.select("doc_id", F.col("label").cast("string")).dropna()
    label_counts = dict(
        labelled_df.groupBy("label").count().limit(max_rows + 1).collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot show every label")
    if not label_counts:
        return Sample({}, {})
    rows_per_label = max_rows // len(label_counts)
    bytes_per_label = max_bytes // len(label_counts)
    # Downsample first, so the window sees about twice `rows_per_label` even for a very large label.
    fractions = nested_literal(
        {label: 2 * rows_per_label / n for label, n in label_counts.items()},
        "map<string, double>",
    )
    downsampled_df = labelled_df.filter(
        deterministic_uniform("doc_id") < fractions[F.col("label")]
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(deterministic_uniform("doc_id"), "doc_id")
    )
    sampled_ids_df = downsampled_df.withColumn("rank", rank).filter(
        F.col("rank") <= rows_per_label
    )
    text_bytes = F.octet_length("text")
    texts_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .filter(text_bytes.between(1, bytes_per_label))
        .groupBy("label", sanitize_text().alias("text"))
        .agg(F.min("rank").alias("rank"))
    )
    window = Window.partitionBy("label").orderBy("rank", "text")
    within_limits = (F.row_number().over(window) <= rows_per_label) & (
        F.sum(text_bytes).over(window) <= bytes_per_label
    )
    texts_by_label: dict[str, list[str]] = {}
    sample_df = (
        texts_df.withColumn("fits", within_limits)
        .filter("fits")
        .select("label", "rank", "text")
    )
    for label, _, text in sorted(sample_df.collect()):
        texts_by_label.setdefault(label, []).append(text)
    return Sample(texts_by_label, label_counts)


def fit_classifier(
    sample: Sample,
    featurize: Callable[[str], Iterable[FeatureBag]],
    epochs: int,
    rate: float,
) -> Classifier:
    """Fit a classifier on the sample's training set and calibrate it on the holdout set."""
    train_set, holdout_set = (
        [
            (bag, label)
            for text, label in sample.part(is_holdout)
            for bag in featurize(text)
            if bag.size
        ]
        for is_holdout in (False, True)
    )
    model = _fit_sgd(list(sample.texts), train_set, epochs, rate)
    return _calibrate(model, holdout_set) if holdout_set else model


def _fit_sgd(
    labels: list[str],
    examples: Sequence[tuple[FeatureBag, int]],
    epochs: int,
    rate: float,
) -> Classifier:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    # Initialize to zero so that features unseen in training favour no label.
    embeddings = np.zeros((1 << BUCKET_BITS, _WIDTH), np.float32)
    weights = rng.normal(0, _WIDTH**-0.5, (_WIDTH, len(labels))).astype(np.float32)
    epochs = max(epochs, _MIN_STEPS // max(1, len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        bag, label = examples[example_index]
        bag_embeddings = embeddings.take(bag.buckets, axis=0)
        hidden = bag.weights @ bag_embeddings
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= rate * (1 - step / len(order))
        # Normalize both updates so that long and short texts change the logits equally.
        normalized_weights = bag.weights / (bag.weights @ bag.weights)
        embeddings[bag.buckets] = bag_embeddings - np.outer(
            normalized_weights, weights @ error
        )
        weights -= np.outer(hidden / (_WIDTH + hidden @ hidden), error)
    return Classifier(labels, embeddings, weights)


def _calibrate(
    model: Classifier, examples: Sequence[tuple[FeatureBag, int]]
) -> Classifier:
    """Fit temperature scaling (Guo et al., 2017), with a lower temperature for longer texts.

    Label smoothing with the weight of one example avoids overconfidence on an error-free sample.
    """
    logits = np.array([model.logits(bag) for bag, _ in examples], np.float64)
    sizes = np.array([[bag.size] for bag, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    targets = np.full(logits.shape, smoothing / len(model.labels))
    targets[np.arange(len(examples)), [label for _, label in examples]] += 1 - smoothing

    def loss(params: tuple[float, float]) -> float:
        scale, half_size = params
        scaled_logits = logits * (scale * sizes / (sizes + half_size))
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    scale, half_size = min(
        product(np.geomspace(0.25, 32, 22), 2.0 ** np.arange(10)), key=loss
    )
    return replace(model, scale=float(scale), half_size=float(half_size))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(initial=-np.inf))
    return exp_logits / exp_logits.sum()
