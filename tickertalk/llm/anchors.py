"""Content-based sharding that co-locates identical strings without an all-pairs comparison of shards.

A string's anchor is its minimizer: the minimum hash of its fixed-width substrings (Roberts et al. 2004,
"Reducing storage requirements for biological sequence comparison"). An anchor's `home` is the lowest id
of any document containing it. Identical strings share an anchor, and therefore a home. A string whose anchor
occurs only once in the corpus has no duplicate and needs no home. Anchors are used only for routing, so
hash collisions add work but never change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertalk.llm.arrays import (
    factorize,
    group_minima,
    group_sums,
    mix64,
    lengths_to_offsets,
    run_offsets,
    run_starts,
)
from tickertalk.llm.blocks import (
    Block,
    BlockGroup,
    partition_into_blocks,
    map_text_partitions,
    keep,
    plan_partitions,
    filter_by_kind,
    shuffle_to_blocks,
    shuffle_to_rows,
)
from tickertalk.llm.suffix_arrays import uint64_sort_keys
from tickertalk.llm.text import to_byte_buffer

_CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_passages(
    texts: DataFrame, length: int, partition_bytes: int
) -> DataFrame:
    """Return all potentially duplicated `length`-byte substrings as runs: `doc_id`, `start`, `count` and `home`."""
    partition_bytes, buckets = plan_partitions(texts, partition_bytes)
    blocks = map_text_partitions(
        texts, partition_bytes, partial(_emit_anchors, length, buckets)
    )
    home_blocks = shuffle_to_blocks(
        _assign_anchor_partitions, filter_by_kind(blocks, "anchors")
    )
    return shuffle_to_rows(
        _merge_runs_into_passages,
        "doc_id long, start long, count long, home long",
        filter_by_kind(blocks, "stretches"),
        home_blocks,
    )


def _emit_anchors(
    length: int, buckets: int, part: int, docs: pa.Table
) -> Iterator[Block]:
    """Retain the partition's runs of substrings sharing an anchor, and emit each distinct anchor to its bucket."""
    data, doc_offsets = to_byte_buffer(docs["text"])
    if np.diff(doc_offsets).max() < length:
        return
    split_points = np.unique([doc_offsets, doc_offsets - length + 1])
    chunk_runs = (
        _find_anchor_runs(data, chunk_start, length, split_points)
        for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES)
    )
    starts, counts, anchors, repeats_in_run = map(
        np.concatenate, zip(*chunk_runs, strict=True)
    )
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    within_doc = starts + length <= doc_offsets[doc_indices + 1]

    doc_ids, (unique_anchors, codes) = docs["doc_id"].to_numpy(), factorize(
        mix64(anchors[within_doc])
    )
    min_doc_ids = group_minima(
        codes, doc_ids[doc_indices[within_doc]], len(unique_anchors)
    )
    occurrences = np.minimum(
        group_sums(codes, 1 + repeats_in_run[within_doc], len(unique_anchors)), 2
    )
    yield keep(
        "stretches",
        part,
        doc_ids,
        doc_indices[within_doc],
        counts[within_doc],
        codes,
        unique_anchors % buckets,
    )
    yield from partition_into_blocks(
        "anchors",
        part,
        unique_anchors % buckets,
        unique_anchors,
        min_doc_ids,
        occurrences,
    )


def _find_anchor_runs(
    data: np.ndarray, chunk_start: int, length: int, split_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For substrings starting in one chunk, return each run's start, count, anchor and whether the anchor repeats in it."""
    chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
    hashes = mix64(uint64_sort_keys(chunk)[:-8]).view(np.uint64)
    width = 8
    while 4 * width <= length:
        hashes = (
            hashes[:-width] * (_HASH_MULTIPLIER + np.uint64(width)) + hashes[width:]
        )
        width = 2 * width
    min_hashes = hashes
    span = 1
    window_size = length - width + 1
    while span < window_size:
        step = min(span, window_size - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    is_run_start = run_starts(min_hashes)
    is_run_start[
        split_points[
            slice(
                *np.searchsorted(
                    split_points, [chunk_start, chunk_start + len(min_hashes)]
                )
            )
        ]
        - chunk_start
    ] = True
    offsets = run_offsets(is_run_start)
    repeats_in_run = np.logical_or.reduceat(
        (hashes[window_size - 1 :] == min_hashes) & ~is_run_start, offsets[:-1]
    )
    return (
        chunk_start + offsets[:-1],
        np.diff(offsets),
        min_hashes[offsets[:-1]],
        repeats_in_run,
    )


def _assign_anchor_partitions(bucket: BlockGroup) -> Iterator[Block]:
    source_partitions, anchors, min_doc_ids, occurrences = bucket.with_sources(
        "anchors"
    )
    unique_anchors, codes = factorize(anchors)
    is_repeated = group_sums(codes, occurrences, len(unique_anchors)) > 1
    home_doc_ids = group_minima(codes, min_doc_ids, len(unique_anchors)) * is_repeated
    yield from partition_into_blocks(
        "homes",
        bucket.number,
        source_partitions,
        is_repeated[codes],
        home_doc_ids[codes],
    )


def _merge_runs_into_passages(part: BlockGroup) -> pa.Table:
    """Merge adjacent runs with the same home into one passage, so duplicated text is shuffled once, as a unit."""
    doc_ids, doc_indices, counts, codes, buckets = part["stretches"]
    is_repeated, home_doc_ids = (
        column[codes] for column in part.replies("homes", buckets)
    )
    cumulative_counts = lengths_to_offsets(counts)
    passage_offsets = run_offsets(run_starts(doc_indices, is_repeated, home_doc_ids))
    start_runs, end_runs = (
        bounds[is_repeated[passage_offsets[:-1]] > 0]
        for bounds in (passage_offsets[:-1], passage_offsets[1:])
    )
    starts = (
        cumulative_counts[start_runs]
        - cumulative_counts[np.searchsorted(doc_indices, doc_indices[start_runs])]
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices[start_runs]],
            "start": starts,
            "count": cumulative_counts[end_runs] - cumulative_counts[start_runs],
            "home": home_doc_ids[start_runs],
        }
    )
