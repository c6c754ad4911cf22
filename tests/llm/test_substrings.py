"""Test seed-and-extend substring deduplication against a brute-force sliding window."""

import random

import pytest

from landfall.llm import substrings
from landfall.llm.queries import repeated_passages
from landfall.llm.substrings import remove_repeats, repeated_spans
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    add_dirty_data,
)


def reference_substring_removal(texts, min_words):
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed_indices.update(range(start, start + min_words))
            seen.add(window)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return result


def run_substring_removal(docs_df, *window_sizes):
    rows = (
        remove_repeats(docs_df, *window_sizes)
        .select("doc_id", "text", "n_words", "n_removed")
        .collect()
    )
    return sorted(
        (doc_id, (text or "").encode().split(), *counts)
        for doc_id, text, *counts in rows
    )


@pytest.mark.parametrize(
    ("min_words", "seed_words", "part"),
    [(9, 3, 10**6), (9, 1, 7), (8, 20, 2), (1, 1, 50)],
)
def test_matches_reference_on_random_repetitive_texts(
    spark, monkeypatch, min_words, seed_words, part
):
    monkeypatch.setattr(substrings, "_SEEDS_PER_PART", part)
    monkeypatch.setattr(substrings, "_SEEDS_PER_TASK", 100)
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(80)]
    assert run_substring_removal(
        create_corpus_df(spark, texts), min_words, seed_words
    ) == reference_substring_removal(texts, min_words)


def test_matches_reference_on_skewed_edge_case_and_long_texts(spark, as_if_large):
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(n, 2)} {passage} {generate_text(-n % 40, 3)}"
        for n in range(1, 2_500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "again " * 5_000,
        generate_text(1, 150_000),
        f"x {generate_text(1, 30_000)}",
    ]
    dirty_df = add_dirty_data(
        create_corpus_df(spark, texts), "n_words", "bounds", "owner", "row", "start"
    )
    assert run_substring_removal(dirty_df) == reference_substring_removal(texts, 20)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = [
        "a b c d e f",
        " x\ta b  c d e\n\ny\nz d e f \n",
        "A b c  a b",
        None,
        "a b c\nd e f",
    ]
    docs_df = create_corpus_df(spark, texts)
    assert_rows_equal(repeated_spans(docs_df, 3, 2), [(1, 1, 6), (1, 8, 11), (4, 0, 6)])
    expected_texts = [texts[0], " x\ty\nz", texts[2], None, ""]
    assert_rows_equal(
        remove_repeats(docs_df, 3, 2).select("doc_id", "text"),
        list(enumerate(expected_texts)),
    )


def test_filtering_on_counts_evaluates_udf_once(spark, capsys):
    remove_repeats(create_corpus_df(spark, ["a b", "a b"]), 2).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert remove_repeats(create_corpus_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        repeated_passages(spark, str(data_dir)), data_dir, "repeated_passages"
    )
