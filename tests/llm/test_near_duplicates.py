"""Tests comparing near-duplicate groups with brute-force Jaccard similarity on exact shingle sets."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    make_edge_case_rows,
    get_texts_by_id,
    documents,
    mutate_text,
    prose,
    find_component_roots,
    words_of,
)
from tests.support.tables import assert_same_rows
from tickertalk.llm.bottom_k import (
    SimilarityConfig,
    compute_shingle_sets,
    count_sketch_overlap,
)
from tickertalk.llm.near_duplicates import group_near_duplicates


def brute_force_near_duplicates(rows) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = words_of(text)
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return intersection_size > 0 and 100 * intersection_size >= 75 * (
            len(a) + len(b) - intersection_size
        )

    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_groups_duplicates_transitive_matches_threshold_and_edge_cases(spark):
    rows = [
        (seed, prose(seed // 3, 300).upper() if seed % 3 else prose(seed // 3, 300))
        for seed in range(9)
    ]
    rows += [
        (100 + num_edits, mutate_text(prose(50, 400), num_edits, num_edits))
        for num_edits in range(0, 24, 2)
    ]
    rows += [
        (250 - step, make_numbered_words(20 * step, 20 * step + 200))
        for step in range(8)
    ]
    rows += [
        (300, make_numbered_words(1000, 1404)),
        (301, make_numbered_words(1000, 1304)),
        (302, make_numbered_words(1101, 1404)),
    ]
    expected = brute_force_near_duplicates(rows + make_edge_case_rows())
    assert {
        (301, 300, 300, False),
        (302, 299, 302, True),
        (250, 196, 243, False),
    } < set(expected)
    assert {(9004, 1, 9003, False), (9001, 0, 9001, True), (9002, 0, 9002, True)} < set(
        expected
    )
    assert_same_rows(
        group_near_duplicates(documents(spark, rows + make_edge_case_rows())), expected
    )


def test_finds_all_matches_when_large_clusters_and_boilerplate_exceed_tile_size(spark):
    rows = [
        (seed, mutate_text(prose(1, 150), seed, seed % 8)) for seed in range(1, 120)
    ]
    rows += [
        (1000 + seed, f"{prose(2, 150)} {prose(seed + 9, 24 + seed % 20)}")
        for seed in range(120)
    ]
    rows += [
        (2000 + seed, mutate_text(text, seed, 1))
        for seed, (_, text) in enumerate(rows[::6])
    ]
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), tile_shingles=600),
        brute_force_near_duplicates(rows),
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_union_sketch_jaccard_estimate_is_unbiased():
    estimates = []
    for start in range(0, 100_000, 2000):
        shingle_sets = compute_shingle_sets(
            pa.array(
                [
                    make_numbered_words(start, start + 754),
                    make_numbered_words(start + 250, start + 1004),
                ]
            ),
            5,
        )
        left_sketch, right_sketch = np.unique(shingle_sets, return_inverse=True)[
            1
        ].reshape(2, -1)[:, :128]
        intersection_sizes, union_sizes = count_sketch_overlap(
            left_sketch, right_sketch[None]
        )
        estimates.append(intersection_sizes[0] / union_sizes[0])
    assert abs(np.mean(estimates) - 0.5) < 0.02


def test_lower_miss_probability_lowers_required_sketch_overlap():
    assert SimilarityConfig(percent=100).sketch_overlap() == 128
    assert (
        60
        < SimilarityConfig().sketch_overlap()
        < SimilarityConfig(miss_probability=0.01).sketch_overlap()
        < 96
    )
