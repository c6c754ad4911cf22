"""Test tokenization against the reference tokenizer and packing against brute-force best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.packing import (
    OpenBinIndex,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from landfall.llm.queries import TOKENIZER_FILE, packed_sequences
from landfall.llm.tokens import Encoder, read_tokenizer
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_dirty_data,
    read_parquet_rows,
)


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_and_count_sequences(chunks, capacity):
    """Return the sequence count, asserting that none has gaps, overlaps or too many tokens."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_uses_best_fit_and_closes_fullest_bin_at_limit(lengths, max_open_bins):
    bins, loads = OpenBinIndex(20, max_open_bins), []
    for length in lengths:
        load = max((load for load in loads if load + length <= 20), default=0)
        assert bins.place(length)[1] == load
        if load:
            loads.remove(load)
        elif len(loads) == max_open_bins and length < 20:
            loads.remove(max(loads))
        if load + length < 20:
            loads.append(load + length)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(file):
    tricky_texts = [
        "ΟΔΟΣ ΟΔΟΣ.",
        "e \u0301a e\u0301",
        "it 's it's\n'll",
        "a<|endoftext|>b <|endoftext|>",
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        *tricky_texts,
        generate_text(1, 9_000, "south"),
    ]
    rng = random.Random(0)
    alphabet = "aeJZéÀßµÿİ\u030c.,!*)'s1-  \n\u00a0"
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(2_000)]
    encoder = Encoder(read_tokenizer(file))
    assert encoder.goes_by_word == (file == TOKENIZER_FILE)
    assert encoder.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == reference_token_ids(texts, file)
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    dirty_df = add_dirty_data(create_corpus_df(spark, texts), "ids", "length", "offset")
    packed_df = pack_documents(
        dirty_df, read_tokenizer(TOKENIZER_FILE), 1, capacity=64, open_bins=3
    )
    chunks = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(chunks, 64) == len(sequences)
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == 64 * chunk.piece == len(tokens_by_doc[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        tokens_by_doc[chunk.doc_id].extend(
            ids[chunk.offset : chunk.offset + chunk.length]
        )
    assert list(tokens_by_doc.values()) == [
        [*ids, 1] for ids in reference_token_ids(texts)
    ]


def test_shards_have_disjoint_sequences_independent_of_partitioning(spark):
    chunks_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 25 + 1 AS length"
    )
    packed_df = pack_chunks(chunks_df, 5, capacity=50)
    assert (
        validate_and_count_sequences(packed_df.collect(), 50)
        < 1.1 * sum(n % 25 + 1 for n in range(900)) / 50
    )
    assert_rows_equal(
        pack_chunks(chunks_df.repartition(7), 5, capacity=50), rows_of(packed_df)
    )
    with pytest.raises(Exception, match="must have 1 to 9 tokens"):
        pack_chunks(chunks_df, 1, capacity=9).collect()


def test_handles_empty_input(spark):
    assert pack_documents(
        create_corpus_df(spark, []), read_tokenizer(TOKENIZER_FILE), 1
    ).isEmpty()


def test_packed_sequences_query_matches_reference(spark, data_root):
    docs = read_parquet_rows(data_root / "sf0.01", "documents")
    expected = [
        (doc["doc_id"], start // 4_096, start, len(chunk), zlib.crc32(chunk.tobytes()))
        for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs))
        for start in range(0, len(ids) + 1, 4_096)
        for chunk in [np.array([*ids, 1][start : start + 4_096], "<u4")]
    ]
    chunks = packed_sequences(spark, str(data_root / "sf0.01")).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert (
        validate_and_count_sequences(chunks, 4_096)
        < 1.02 * sum(chunk.length for chunk in chunks) / 4_096
    )
