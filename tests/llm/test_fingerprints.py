"""Test multiset hash fingerprints: expected values, invariants and incremental updates."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.fingerprints import (
    LANES,
    as_hex,
    compare_revisions,
    delete,
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    insert,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_TEXTS, create_corpus_df, add_dirty_data


def reference_fingerprint_hex(text):
    lane_sums = np.zeros(LANES, np.int64)
    for line in filter(None, (text or "").encode().splitlines()):
        lane_sums += np.frombuffer(hashlib.shake_128(line).digest(2 * LANES), "<i2")
    return "".join(f"{lane % 2**32:08x}" for lane in lane_sums)


def build_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_for_edge_cases_and_overflow(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "same\n" * 150_000]
    result_df = fingerprint_documents(
        add_dirty_data(create_corpus_df(spark, texts), "fingerprint")
    )
    expected = [(text, reference_fingerprint_hex(text)) for text in texts] * 3
    assert_rows_equal(result_df.select("text", as_hex(F.col("fingerprint"))), expected)
    assert fingerprint_documents(create_corpus_df(spark, [])).isEmpty()


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    texts = ["a\nb\nb", "b\r\n\na\nb\n", "a\nb", "a\na\nb", "a b b"]
    fingerprints_df = create_corpus_df(spark, texts).select(
        "doc_id", fingerprint("text").alias("lanes")
    )
    groups_df = fingerprints_df.groupBy("lanes").agg(
        F.sort_array(F.collect_list("doc_id"))
    )
    assert_rows_equal(groups_df.drop("lanes"), [([0, 1],), ([2],), ([3],), ([4],)])


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    docs_df = fingerprint_documents(
        create_corpus_df(spark, ["gone\n" + "same\n" * 60_000])
    )
    updated_fingerprint = delete(
        insert(F.col("fingerprint"), F.lit("same\n" * 60_000)), F.lit("gone")
    )
    assert_rows_equal(
        docs_df.select(as_hex(updated_fingerprint)),
        [(reference_fingerprint_hex("same\n" * 120_000),)],
    )


def test_group_fingerprint_ignores_row_boundaries(spark):
    rows = [
        ("x", "a\nb"),
        ("x", "c"),
        ("x", None),
        (None, "c\nb\na"),
        *[("y", "z\n" * 50_000)] * 3,
    ]
    result_df = fingerprint_groups(
        make_df(spark, rows, "source string, text string"), "source"
    )
    text_by_source = {"x": "a\nb\nc", None: "a\nb\nc", "y": "z\n" * 150_000}
    expected = [
        (source, reference_fingerprint_hex(text))
        for source, text in text_by_source.items()
    ]
    assert_rows_equal(
        result_df.select("source", as_hex(F.col("fingerprint"))), expected
    )


def test_revised_fingerprints_are_exact_and_similarity_reflects_paragraph_overlap(
    spark,
):
    expected_similarities = {
        (build_paragraphs(range(60)), build_paragraphs(range(59, -1, -1))): 1.0,
        (build_paragraphs(range(60)), build_paragraphs(range(20, 80))): 0.5,
        (build_paragraphs(range(60)), build_paragraphs(range(60, 120))): 0.0,
        (build_paragraphs([1, 1]), build_paragraphs([1])): 2 / 3,
        (None, ""): 1.0,
        (None, "a"): 0.0,
    }
    rows = [(text, edited_text, text) for text, edited_text in expected_similarities]
    revisions_df = make_df(
        spark, rows, "text string, edited_text string, other_text string"
    )
    for row in compare_revisions(revisions_df).collect():
        assert np.array(
            row.edited_fingerprint, ">i4"
        ).tobytes().hex() == reference_fingerprint_hex(row.edited_text)
        assert row.near_edited == pytest.approx(
            expected_similarities[row.text, row.edited_text], abs=0.12
        )
        assert 0 <= row.near_edited <= row.near_other == 1
