"""Document-level language identification, with rejection of texts in unknown languages."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import fmean, median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.llm.classifier import (
    BUCKET_BITS,
    FeatureBag,
    Classifier,
    fit_classifier,
    sample_labelled_texts,
)
from landfall.llm.frames import required_group_count, ensure_parallelism, sanitize_text

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_PASSAGE_CHARACTERS = 150
_CHARACTERS_AT_ONCE = 1 << 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and the minimum logit margin required to accept each language.

    Softmax picks a known language even for out-of-distribution text, but with a much smaller
    margin than for text that is actually in that language.
    """

    classifier: Classifier
    least_leads: list[float]

    @property
    def labels(self) -> list[str]:
        return self.classifier.labels

    def judge(self, text: str, min_confidence: float) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is accepted."""
        features = _extract_subword_features(text)
        logits = self.classifier.logits(features)
        best = logits.argmax()
        score = self.classifier.calibrated(logits, features.size)[best]
        is_accepted = (
            score >= min_confidence
            and _logit_margin(logits, best) >= self.least_leads[best]
        )
        return self.labels[best], score, is_accepted


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 3_000,
    sample_bytes: int = 32 << 20,
    margin_ratio: float = 1 / 3,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `sample_rows` rows and `sample_bytes` bytes.

    The sample is balanced across languages and deduplicated by text. Rows missing an id, language
    or text are dropped. Each language's minimum logit margin is `margin_ratio` times its median
    margin on the holdout set.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_texts(labels, docs, sample_rows, sample_bytes)
    classifier = fit_classifier(sample, _featurize_with_excerpts, epochs=2, rate=0.3)
    margins: list[list[float]] = [[] for _ in classifier.labels]
    for text, label in sample.part(held_back=True):
        margins[label].append(
            _logit_margin(classifier.logits(_extract_subword_features(text)), label)
        )
    return LanguageModel(
        classifier, [margin_ratio * median(values or [0]) for values in margins]
    )


def predict_language(
    text: Column | str, model: LanguageModel, min_confidence: float = 0.6
) -> Column:
    """Return a struct of the top language `lang_pred`, its probability `score`, and `rejected`.

    The probability is calibrated on the holdout set. A prediction is accepted if it meets both
    `min_confidence` and the language's minimum logit margin. A text is rejected unless it is
    accepted as a whole or at least half of its passages are, so texts that mix known languages are
    kept. Ties are broken by language name in ascending order.

    A text that is null or has no letters is labelled `und` with score 0 and rejected. A model fitted
    on no labelled rows labels every text `und`, but does not reject texts that contain letters.
    """

    def has_enough_accepted_passages(text: str) -> bool:
        return (
            fmean(
                model.judge(passage, min_confidence)[2]
                for passage in _split_passages(text)
            )
            >= 0.5
        )

    def predict(text: str) -> tuple[str, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not model.labels:
            return UNDETERMINED, 0.0, not has_letter
        label, score, is_accepted = model.judge(text, min_confidence)
        return label, score, not (is_accepted or has_enough_accepted_passages(text))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def language(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

    return language(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add the `predict_language` fields as columns, overwriting any with the same names.

    Texts are never truncated. Duplicate rows and null ids are kept. Empty input gives empty output.
    """
    # Evaluate the UDF once; otherwise filtering on one field would rerun the model for the others.
    predictions = with_columns_computed_once(
        ensure_parallelism(docs),
        lang_pred=predict_language("text", model, min_confidence),
    )
    return predictions.withColumns(
        {field.name: F.col("lang_pred")[field.name] for field in _PREDICTION_TYPE}
    )


def _logit_margin(logits: np.ndarray, label: int) -> float:
    """Return the label's logit minus the highest other logit, or zero if it is the only label."""
    return float(logits[label] - max(np.delete(logits, label), default=logits[label]))


def _split_passages(text: str) -> Iterator[str]:
    """Split the text into short passages of roughly equal length."""
    num_passages = required_group_count(len(text), _PASSAGE_CHARACTERS)
    bounds = (len(text) * i // num_passages for i in range(num_passages + 1))
    return (text[start:stop] for start, stop in pairwise(bounds))


def _extract_subword_features(text: str) -> FeatureBag:
    """Return the relative frequency of each hashed subword in the text."""
    padded = f" {text.lower()} "
    if len(padded) <= _CHARACTERS_AT_ONCE:
        buckets, counts = np.unique(_subword_buckets(padded, 0), return_counts=True)
    else:
        counts = sum(
            np.bincount(_subword_buckets(padded, start), minlength=1 << BUCKET_BITS)
            for start in range(0, len(padded), _CHARACTERS_AT_ONCE)
        )
        buckets = np.flatnonzero(counts)
        counts = counts[buckets]
    size = int(counts.sum())
    return FeatureBag(buckets, counts.astype(np.float32) / max(size, 1), size)


def _subword_buckets(text: str, start: int) -> np.ndarray:
    """Hash the character 1- to 4-grams that begin in the chunk at `start`.

    N-grams include word boundaries. Any ASCII character other than a letter counts as a boundary.
    """
    chunk = text[start : start + _CHARACTERS_AT_ONCE + _MAX_SUBWORD_LENGTH - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    hashes = code_points * _GOLDEN_RATIO
    is_subword = in_word
    subword_hashes = []
    for length in range(1, _MAX_SUBWORD_LENGTH + 1):
        if length > 1:
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _GOLDEN_RATIO
            # Word boundaries are only allowed at the start or end of a subword.
            is_subword = (
                in_word[:-1] | in_word[1:]
                if length == 2
                else is_subword[:-1] & in_word[length - 2 : -1]
            )
        subword_hashes.append(
            hashes[:_CHARACTERS_AT_ONCE][is_subword[:_CHARACTERS_AT_ONCE]]
        )
    return np.concatenate(subword_hashes) >> np.uint32(32 - BUCKET_BITS)


def _featurize_with_excerpts(text: str) -> Iterator[FeatureBag]:
    """Featurize the text and short excerpts of it, so training and calibration cover short texts."""
    yield _extract_subword_features(text)
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    for length in (1 + text_hash % 3, 4 + text_hash % 13):
        if length < len(words):
            start = text_hash // length % (len(words) - length + 1)
            yield _extract_subword_features(" ".join(words[start : start + length]))
