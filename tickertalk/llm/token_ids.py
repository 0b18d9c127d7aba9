"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickertalk.llm.arrays import lengths_to_offsets, concat_ranges
from tickertalk.llm.text import WHITE_SPACE, balanced_slices, slice_texts, split_words

_WORDS_PER_CALL = 256
_WORDS_PER_SLICE = 1 << 17
# A rare single-token word, inserted between the words of a tokenizer call to delimit their ids.
_WORD_SEPARATOR = "^"
# A plain word consists of these letters, optionally followed by this punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?)*#$%&"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context, so each distinct
    word is encoded only once per batch. If it is also case-insensitive and splits off punctuation,
    "Word," and "word." reuse the same encoded stem. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        # A Spark task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids([_WORD_SEPARATOR])[0]
        self._by_word = len(self._divider) == 1 and self._drops_white_space()
        self._by_stem = self._splits_and_folds_plain_words()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text offsets for each slice of `texts`. Nulls are treated as empty."""
        if not self._by_word:
            yield from (
                _flatten(self._ids(chunk.fill_null("").to_pylist()))
                for chunk in slice_texts(texts)
            )
            return
        words = split_words(texts, fold_case=False)
        encoded_vocab = self._encode_vocabulary(words.spellings())
        for row_slice in balanced_slices(np.diff(words.offsets), _WORDS_PER_SLICE):
            bounds = words.offsets[row_slice.start : row_slice.stop + 1]
            ids, offsets = _gather(*encoded_vocab, words.codes[bounds[0] : bounds[-1]])
            yield ids, offsets[bounds - bounds[0]]

    def _encode_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_stem:
            return self._encode_all(words)
        matches = pc.extract_regex(
            words, rf"\A(?P<stem>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)\z"
        )
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(matches, "stem")), words)
        parts = pa.concat_arrays(
            [stems, pc.struct_field(matches, "marks").fill_null("")]
        ).dictionary_encode()
        ids, offsets = _gather(
            *self._encode_all(parts.dictionary),
            parts.indices.to_numpy().reshape(2, -1).T.ravel(),
        )
        return ids, offsets[::2].copy()

    def _encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_iter = chain.from_iterable(
            chunk.to_numpy(zero_copy_only=False) for chunk in slice_texts(words)
        )
        encoded = [
            self._encode_words(batch) for batch in batched(word_iter, _WORDS_PER_CALL)
        ] or [_flatten([])]
        lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        return np.concatenate([ids for ids, _ in encoded]), lengths_to_offsets(lengths)

    def _encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(
            self._ids([f" {_WORD_SEPARATOR} ".join([*words, ""])])[0], np.uint32
        )
        word_ends = np.flatnonzero(ids == self._divider[0])
        if len(word_ends) != len(words):
            return _flatten(self._ids(list(words)))
        return ids[ids != self._divider[0]], np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _drops_white_space(self) -> bool:
        words = ["One", "word's", "(café),", "42", "end."]
        expected_ids = list(chain.from_iterable(self._ids(words)))
        return all(
            ids == expected_ids
            for ids in self._ids(
                [chr(codepoint).join(words) for codepoint in WHITE_SPACE]
            )
        )

    def _splits_and_folds_plain_words(self) -> bool:
        raw_words = [
            f"{letter}o{letter}{punct}{punct}"
            for letter in _LETTERS
            for punct in _PUNCTUATION
        ]
        normalized_words = [f"{word[:3].lower()} {word[3:]}" for word in raw_words]
        return self._ids([" ".join(raw_words)]) == self._ids(
            [" ".join(normalized_words)]
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _gather(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of the entries at `indices`, along with their offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        [len(ids) for ids in id_lists]
    )
