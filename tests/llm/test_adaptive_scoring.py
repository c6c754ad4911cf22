"""Test adaptive prediction by partial matching (PPM) against a byte-by-byte reference coder."""

import math
from collections import Counter, defaultdict

import pytest

from landfall.llm import ppm
from landfall.llm.ppm import compute_adaptive_code_lengths
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_dirty_data,
)


def reference_adaptive_score(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    trie, score = defaultdict(Counter), 0.0
    for position in range(order, len(data)):
        byte, excluded = data[position], set()
        nodes = [
            trie[data[position - depth : position]] for depth in range(order, -1, -1)
        ]
        for node in nodes:
            if symbol_counts := {
                symbol: count
                for symbol, count in node.items()
                if symbol not in excluded
            }:
                total = sum(symbol_counts.values()) + len(symbol_counts)
                score += math.log10(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded.update(symbol_counts)
        else:
            score -= math.log10(256 - len(excluded))
        for node in nodes:
            node[byte] += 1
    return score


@pytest.mark.parametrize("order", [0, 2, 6])
def test_scores_match_reference_coder(spark, monkeypatch, order):
    monkeypatch.setattr(ppm, "_EXCLUSIONS_AT_ONCE", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        "abracadabra",
        "ABRAcadabra",
        generate_text(1, 40),
        generate_text(2, 6_000, "south"),
    ]
    rows = sorted(
        compute_adaptive_code_lengths(
            add_dirty_data(create_corpus_df(spark, texts), "score"), order
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_adaptive_score(text, order) for text in texts]
    )


def test_long_repetitive_text_has_low_bits_per_byte(spark):
    docs_df = create_corpus_df(
        spark, [f"{generate_text(3, 20)} " * 20_000, generate_text(3, 300), None]
    )
    repetitive, varied, empty = sorted(compute_adaptive_code_lengths(docs_df).collect())
    assert repetitive.bits_per_byte < 0.5 < 1.5 < varied.bits_per_byte
    assert empty.bits_per_byte == pytest.approx(8)


def test_handles_empty_input_and_rejects_order_above_max(spark):
    assert compute_adaptive_code_lengths(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 0 to 6"):
        compute_adaptive_code_lengths(create_corpus_df(spark, []), 7)
