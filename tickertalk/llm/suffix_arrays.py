"""Build per-shard suffix arrays and merge sorted runs across shards."""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tickertalk.llm.arrays import run_offsets, run_starts

_PREFIX_BYTES = 5
_PREFIX_BITS = 8 * _PREFIX_BYTES + 3


def uint64_sort_keys(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each position, including one past the end, as an order-preserving uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. If `depth` is set, sort by at least that many bytes.

    Uses prefix doubling from Larsson and Sadakane (2007), "Faster suffix sorting". A suffix's rank is the
    first index of its group. Each pass refines only the tied groups, using the rank of the suffix
    `prefix_length` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    index_bits = len(data).bit_length()
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    unsorted_indices = suffixes = np.arange(size)
    prefixes = (
        uint64_sort_keys(data)[:size] >> np.uint64(64 - 8 * _PREFIX_BYTES)
    ).view(np.int64)
    keys = prefixes << 3 | np.minimum(size - suffixes, _PREFIX_BYTES)
    key_bits = _PREFIX_BITS
    prefix_length = _PREFIX_BYTES
    while len(unsorted_indices):
        keys, suffixes = _sort_key_value_pairs(keys, key_bits, suffixes, index_bits)
        suffix_array[unsorted_indices] = suffixes
        if depth is not None and prefix_length >= depth:
            break
        is_group_start = run_starts(keys)
        group_ranks = np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted_indices = unsorted_indices[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << index_bits | ranks[suffixes + prefix_length]
        key_bits = 2 * index_bits
        prefix_length = 2 * prefix_length
    return suffix_array.astype(np.int64)


def _sort_key_value_pairs(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then by value. Pairs that fit in 64 bits are packed, which sorts several times faster."""
    if key_bits + value_bits > 64:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    packed = (keys << value_bits | values).view(np.uint64)
    packed.sort()
    return (packed >> np.uint64(value_bits)).view(np.int64), packed.view(np.int64) & (
        2**value_bits - 1
    )


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at `limit`.

    Kasai et al. (2001) scan the text and reuse the LCP from one position to the next: while the
    predecessors are also consecutive, it decreases by exactly one. This version vectorises each such
    run, so bytes are compared only at the end of a run.
    """
    size = len(data)
    if not size:
        return suffix_array
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    continues_run = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[np.minimum(predecessors[:-1], size - 1)]
    )
    run_bounds = run_offsets(np.append(True, ~continues_run))
    run_ends = run_bounds[1:] - 1
    match_ends = run_ends + _common_prefix_lengths(
        data, run_ends, predecessors[run_ends], limit
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(run_bounds)) - np.arange(size), limit
    )[suffix_array]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = uint64_sort_keys(data)
    byte_limits = np.uint64(256) ** np.arange(8, dtype=np.uint64)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        difference = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += 8 - np.searchsorted(byte_limits, difference, "right")
        active_pairs = active_pairs[
            (difference == 0) & (max_lengths[active_pairs] > offset + 8)
        ]
    return np.minimum(lengths, max_lengths)


class SortedRun(NamedTuple):
    """Sorted, distinct, fixed-length strings, each with the document id and start offset of its first occurrence."""

    strings: np.ndarray
    places: np.ndarray


def merge_runs(runs: Iterable[SortedRun]) -> np.ndarray:
    """Merge runs pairwise by binary search and return the locations of all but each string's first occurrence."""
    queue = deque(runs)
    duplicates = [np.empty((0, 2), np.int64)]
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        insertion_points = np.searchsorted(left.strings, right.strings)
        is_duplicate = (
            left.strings[np.minimum(insertion_points, len(left.strings) - 1)]
            == right.strings
        )
        left_locs = left.places[insertion_points[is_duplicate]]
        right_locs = right.places[is_duplicate]
        is_left_first = np.where(
            left_locs[:, :1] == right_locs[:, :1],
            left_locs[:, 1:] < right_locs[:, 1:],
            left_locs[:, :1] < right_locs[:, :1],
        )
        duplicates.append(np.where(is_left_first, right_locs, left_locs))
        if queue:
            first_locs = left.places.copy()
            first_locs[insertion_points[is_duplicate]] = np.where(
                is_left_first, left_locs, right_locs
            )
            columns = zip((left.strings, first_locs), right, strict=True)
            queue.append(
                SortedRun(
                    *(
                        np.insert(
                            old,
                            insertion_points[~is_duplicate],
                            new[~is_duplicate],
                            axis=0,
                        )
                        for old, new in columns
                    )
                )
            )
    return np.concatenate(duplicates)
