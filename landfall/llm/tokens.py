"""Encode texts as token ids with a pretrained tokenizer."""

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landfall.llm.arrays import batch_slices, run_offsets, split_words

_BYTES_PER_CALL = 16 << 10
_MAX_CACHED_RUNS = 500_000

# A plain word is a sequence of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.upper() != letter.lower()
)
_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"

# Covers every plain-word character, several non-plain words and all ASCII whitespace characters.
_PROBE_TEXT = " ".join(
    [
        " One  word's\tEND,\nthe\r\n2nd\x0b(é)\x0c語 . !",
        *_LETTERS,
        _LETTERS + _PUNCTUATION,
    ]
    + [f"Café{mark}" for mark in _PUNCTUATION]
)


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file as text from `folder`, which defaults to TOKENIZER_DIR.

    The text is sent to the tasks, so only the machine that submits the job needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts without truncation or added special tokens.

    Some tokenizers lowercase text, drop whitespace and split letters from punctuation. If a probe
    text confirms this, a fast path encodes each distinct word once per batch and passes the letters
    of plain words directly to the tokenizer's model. It produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_plain_added_token = any(
            set(token) <= set(f"{_LETTERS}{_PUNCTUATION} ") for token in added_tokens
        )
        self._runs = pa.array([], pa.string())
        self._run_ids = self._whole(self._runs)
        self.goes_by_word = False
        if (
            tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer
            and not has_plain_added_token
        ):
            self._spelling = {
                ord(letter): self._as_modelled(letter) for letter in _LETTERS
            }
            probe = pa.array([_PROBE_TEXT])
            self.goes_by_word = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._word_by_word(texts) if self.goes_by_word else self._whole(texts)

    def _as_modelled(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return _concat_lists(_encode_distinct(self._words, words.values), words.offsets)

    def _words(self, words: pa.Array) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        prefix_ids = self._letter_runs(pc.utf8_lower(letters.fill_null("")))
        remainder_ids = _encode_distinct(self._whole, pc.coalesce(punctuation, words))
        interleave_order = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        interleaved_ids = pa.concat_arrays([prefix_ids, remainder_ids]).take(
            interleave_order
        )
        return _concat_lists(interleaved_ids, 2 * np.arange(len(words) + 1))

    def _letter_runs(self, runs: pa.Array) -> pa.ListArray:
        """Encode runs of letters, caching the results across batches.

        The cache keeps only the first runs seen, which in practice include all the common ones.
        """
        tokenize = self._tokenizer.model.tokenize

        def encode(batch: list[str]) -> Iterable[list[int]]:
            return (
                [token.id for token in tokenize(run.translate(self._spelling))]
                for run in batch
            )

        n_cached = len(self._runs)
        distinct = pc.dictionary_encode(
            pa.concat_arrays([self._runs, runs.cast(pa.string())])
        )
        new_ids = _encode_in_batches(encode, distinct.dictionary[n_cached:])
        ids = pa.concat_arrays([self._run_ids, new_ids])
        self._runs, self._run_ids = (
            distinct.dictionary[:_MAX_CACHED_RUNS],
            ids[:_MAX_CACHED_RUNS],
        )
        return ids.take(distinct.indices[n_cached:])

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        def encode(batch: list[str]) -> Iterable[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return (encoding.ids for encoding in encodings)

        return _encode_in_batches(encode, texts)


def _encode_distinct(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    distinct = pc.dictionary_encode(texts)
    return encode(distinct.dictionary).take(distinct.indices)


def _concat_lists(ids: pa.ListArray, bounds: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `bounds`."""
    return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)


def _encode_in_batches(
    encode: Callable[[list[str]], Iterable[list[int]]], texts: pa.Array
) -> pa.ListArray:
    """Encode texts in small batches, since Python objects use far more memory than packed ids."""
    lengths, ids = [], [np.zeros(0, np.uint32)]
    for batch_slice in batch_slices(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
    ):
        batch_ids = list(encode(texts[batch_slice].to_pylist()))
        lengths.extend(map(len, batch_ids))
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
    return pa.ListArray.from_arrays(run_offsets(lengths), np.concatenate(ids))
