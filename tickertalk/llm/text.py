"""Convert text columns to byte buffers and word tokens without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertalk.llm.arrays import lengths_to_offsets, run_offsets, run_starts

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Tokenize text in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        ).view(np.int64)

    def spellings(self) -> pa.LargeStringArray:
        return self.vocabulary.view(pa.large_string())


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into evenly sized slices, each exceeding `limit` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
    for start, end in pairwise(
        run_offsets(run_starts(offsets[:-1] // target_size)).tolist()
    ):
        yield slice(start, end)


def _text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each batch's `text` column exceeds `max_bytes` by at most one row."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in balanced_slices(_text_sizes(batch["text"]), max_bytes)
        )
        # Python workers are reused across tasks and would otherwise retain Arrow's unused pool memory.
        pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array | pa.ChunkedArray) -> list[pa.Array | pa.ChunkedArray]:
    """Split texts into one or more consecutive slices of about a megabyte each."""
    return [
        texts[rows] for rows in balanced_slices(_text_sizes(texts), _SLICE_BYTES)
    ] or [texts]


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from concatenated bytes and offsets. The inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    fold_case: bool = True,
) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII `separators`. Case folding applies only to A-Z."""
    slices = [_split_slice(part, separators, fold_case) for part in slice_texts(texts)]
    if len(slices) == 1:
        return slices[0]
    merged = pa.concat_arrays([part.vocabulary for part in slices]).dictionary_encode()
    code_mappings = np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(part.vocabulary) for part in slices])[1:-1],
    )
    codes = np.concatenate(
        [
            mapping[part.codes]
            for mapping, part in zip(code_mappings, slices, strict=True)
        ]
    )
    return TokenizedTexts(
        merged.dictionary,
        codes,
        lengths_to_offsets(np.concatenate([np.diff(part.offsets) for part in slices])),
    )


def _split_slice(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, fold_case: bool
) -> TokenizedTexts:
    data, offsets = to_byte_buffer(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_word_start = run_starts(in_word)
    is_word_start[offsets[offsets < len(raw_bytes)]] = True
    is_word_start &= in_word

    word_bytes = raw_bytes.translate(
        bytes(range(256)).lower() if fold_case else None, separators
    )
    encoded = from_byte_buffer(
        word_bytes, run_offsets(is_word_start[in_word])
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )
