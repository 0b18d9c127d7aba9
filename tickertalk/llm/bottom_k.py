"""Word shingling, bottom-k sketches and Jaccard comparison for a bounded number of documents."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tickertalk.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_range_ids,
    range_sums,
    concat_ranges,
    run_starts,
)
from tickertalk.llm.components import merge_labels
from tickertalk.llm.text import split_words

_SKETCH_PADDING = np.iinfo(np.int32).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and sketch filter settings for near-duplicate detection.

    `miss_probability` bounds the filter's false negative rate for a pair exactly at the threshold.
    The rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles and sketches need a positive size, and the percentage must be in 1 to 100"
            )

    def sketch_overlap(self) -> int:
        """Return the minimum number of values a candidate pair must share in a full-size union sketch."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        return max(1, sum(cdf <= self.miss_probability for cdf in accumulate(pmf)))

    def holds(
        self, overlap: np.ndarray, sizes: np.ndarray, other_size: int
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (sizes + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short, non-empty text yields one shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    pad_width = shingle_words - 1
    starts = lengths_to_offsets(lengths + pad_width)
    padded = np.zeros(starts[-1] + pad_width, np.int64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    hashes = np.zeros(starts[-1], np.int64)
    for position in range(shingle_words):
        hashes = hashes * 0x2545F4914F6CDD1D + padded[position : position + len(hashes)]
    hashes = mix64(hashes)
    counts = np.maximum(lengths - pad_width, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    )
    return [values[run_starts(values)] for values in sorted_hashes]


def link_similar_sets(
    shingles: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Compare the sets indexed by `probes` with all others and return component labels with similar sets merged.

    A pair is skipped if it already shares a label, or if either set overlaps too little with all other sets
    combined. Remaining pairs are filtered by their union sketch, then verified by exact Jaccard similarity.
    """
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    sizes = np.diff(offsets)
    shared_counts = range_sums(doc_freqs[codes] > 1, offsets)
    sketches = _build_sketch_matrix(codes, offsets, config.sketch_size)
    min_overlap = config.sketch_overlap()
    labels = labels.copy()
    in_probe = np.zeros(len(doc_freqs), bool)
    is_pending = 100 * shared_counts >= config.percent * sizes
    for probe in probes[is_pending[probes]]:
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        candidates = candidates[
            config.holds(
                np.minimum(shared_counts[candidates], shared_counts[probe]),
                sizes[candidates],
                sizes[probe],
            )
        ]
        if not len(candidates):
            continue
        overlap, union_sizes = count_sketch_overlap(
            sketches[probe], sketches[candidates]
        )
        candidates = candidates[
            (overlap >= min_overlap) | (100 * overlap >= config.percent * union_sizes)
        ]

        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        overlap = range_sums(
            in_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe[probe_codes] = False
        merge_labels(
            labels,
            np.append(
                candidates[config.holds(overlap, sizes[candidates], sizes[probe])],
                probe,
            ),
        )
    return labels


def count_sketch_overlap(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared values in each pair's union sketch, and the size of that union sketch.

    Their ratio is an unbiased estimate of the Jaccard similarity (Broder 1997).
    """
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    is_valid = merged != _SKETCH_PADDING
    is_duplicate = is_valid & (np.diff(merged, axis=1, prepend=-1) == 0)
    rank = np.cumsum(is_valid & ~is_duplicate, axis=1)
    return (is_duplicate & (rank <= len(sketch))).sum(axis=1), np.minimum(
        rank[:, -1], len(sketch)
    )


def _build_sketch_matrix(
    codes: np.ndarray, offsets: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Build a matrix with one row per sorted set, holding its smallest values padded to `sketch_size`."""
    lengths = np.minimum(np.diff(offsets), sketch_size)
    sketches = np.full((len(lengths), sketch_size), _SKETCH_PADDING, np.int32)
    sketches[
        offsets_to_range_ids(lengths_to_offsets(lengths)),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = codes[concat_ranges(offsets[:-1], lengths)]
    return sketches
