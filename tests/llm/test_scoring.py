"""Test the PPM and unigram language models against sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import ppm
from landfall.llm.ppm import compute_code_lengths, train_context_model
from landfall.llm.queries import document_likelihoods
from landfall.llm.unigrams import count_words, compute_unigram_scores
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_dirty_data,
    read_parquet_rows,
)

TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(12)),
    "abracadabra",
    "abracadabra",
    *EDGE_CASE_TEXTS[:5],
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(50, 80),
    generate_text(51, 40, "south"),
    "ABRA cad " * 3_000,
]


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def reference_ppm_scores(training_texts, texts, order):
    def extract_events(text):
        data = b"\xff" * order + to_lowercase_bytes(text) + b"\xff"
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        event for text in training_texts for event in extract_events(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        probability, excluded = 1.0, set()
        for start in range(order + 1):
            candidates = {
                s: n
                for s, n in counts_by_context[context[start:]].items()
                if s not in excluded
            }
            if candidates:
                probability *= candidates.get(symbol, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
            if symbol in candidates:
                return probability
            excluded |= candidates.keys()
        return probability / (256 - len(excluded))

    return [
        sum(math.log10(compute_probability(*event)) for event in extract_events(text))
        for text in texts
    ]


def reference_unigram_scores(training_texts, texts):
    def tokenize(text):
        return [*to_lowercase_bytes(text).split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )
        for token_counts in counts_per_text
    ]


def collect_sorted_by_id(df, *columns):
    return np.array(
        [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]
    )


@pytest.mark.parametrize(("order", "max_frequent"), [(2, 0), (4, 150), (6, 10**6)])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order, max_frequent):
    monkeypatch.setattr(ppm, "_EVENTS_PER_TASK", 20)
    model = train_context_model(
        create_corpus_df(spark, TRAINING_TEXTS), order, max_frequent
    )
    scores_df = compute_code_lengths(
        add_dirty_data(
            create_corpus_df(spark, SCORING_TEXTS), "unit", "total", "score"
        ),
        model,
    )
    assert collect_sorted_by_id(scores_df, "score")[:, 0] == pytest.approx(
        reference_ppm_scores(TRAINING_TEXTS, SCORING_TEXTS, order)
    )


@pytest.mark.parametrize("context", [b"abr", b"zbr", b"zzz", b"\xff\xff\xff"])
def test_conditional_probabilities_sum_to_one(context):
    event_counts = np.unique(
        ppm._extract_events(pa.array(TRAINING_TEXTS), 3).values, return_counts=True
    )
    events = (int.from_bytes(context) << 8) + np.arange(256)
    log_probs = ppm._compute_log_probabilities(
        ppm._build_trie(3, event_counts, event_counts), events
    )
    assert (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_frequent", [5, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark, as_if_large, max_frequent
):
    word_counts = count_words(create_corpus_df(spark, TRAINING_TEXTS), max_frequent)
    assert word_counts.frequent.count() <= max_frequent
    scores_df = compute_unigram_scores(
        add_dirty_data(create_corpus_df(spark, SCORING_TEXTS), "count", "rare"),
        word_counts,
    )
    expected = np.array(reference_unigram_scores(TRAINING_TEXTS, SCORING_TEXTS))
    assert collect_sorted_by_id(
        scores_df, "n_tokens", "n_known", "score"
    ) == pytest.approx(expected)


def test_handles_empty_input(spark):
    empty_df = create_corpus_df(spark, [])
    model = train_context_model(empty_df)
    assert compute_code_lengths(
        create_corpus_df(spark, ["ab"]), model
    ).first().bits_per_byte == pytest.approx(8)
    assert compute_code_lengths(empty_df, model).isEmpty()
    with pytest.raises(ValueError, match="order"):
        train_context_model(empty_df, order=7)


def test_document_likelihoods_query_trains_on_six_sevenths_of_dataset(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.001", "documents")
    docs = sorted((row["doc_id"], row["text"]) for row in rows)
    texts = [text for _, text in docs]
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    )
    training_texts, held_out_texts = (
        list(compress(texts, mask)) for mask in (~held_out, held_out)
    )
    result_df = document_likelihoods(spark, str(data_root / "sf0.001"))
    actual = collect_sorted_by_id(
        result_df,
        "n_tokens",
        "n_known",
        "base_score",
        "held_out",
        "train_tokens",
        "score",
    )
    assert actual[:, :3] == pytest.approx(
        np.array(reference_unigram_scores(training_texts, texts))
    )
    assert (actual[:, 3] == held_out).all() and (
        actual[:, 4] == actual[~held_out, 0].sum()
    ).all()
    assert actual[held_out, 5] == pytest.approx(
        reference_ppm_scores(training_texts, held_out_texts, order=4)
    )
