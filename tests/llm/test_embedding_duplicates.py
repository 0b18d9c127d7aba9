"""Tests for embedding deduplication against brute force, and for the cosine estimator's bias and error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import find_component_roots, with_conflicting_columns
from tests.support.tables import assert_same_rows
from tickertalk.llm.binary_codes import (
    encode,
    estimate_cosines,
    candidate_pair_mask,
    random_rotation,
    normalize_vectors,
)
from tickertalk.llm.embedding_duplicates import CosineSimilarityConfig, group_embeddings

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def create_vectors_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def make_clustered_vectors(count: int, dimension: int) -> np.ndarray:
    """Generate one cluster with a third of the vectors, plus clusters of three. Many pairs are near the threshold."""
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(count, dimension))[
        np.maximum(np.arange(count) // 3, count // 9)
    ]
    return (
        centroids
        + rng.normal(size=centroids.shape) * rng.uniform(0.05, 0.2, (count, 1))
    ).astype(np.float32)


@pytest.mark.parametrize("dimension, tile_rows", [(64, 512), (70, 40), (3, 40)])
def test_edge_counts_and_groups_match_brute_force(spark, dimension, tile_rows):
    vectors = make_clustered_vectors(450, dimension)[[*range(450), 0, 0, 7, 300]]
    labels = np.arange(len(vectors)) % 11 == 5
    unit_vectors = normalize_vectors(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    rows = zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist())
    result_df = group_embeddings(
        create_vectors_df(spark, rows), CosineSimilarityConfig(tile_rows=tile_rows)
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (-1, [1e38, 2e38], 1),
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (2**62, [1e-40, 2e-40], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (vec_id, 2, -1, vec_id == -1) for vec_id in (-1, 30, 2**62)
    ]
    assert_same_rows(
        group_embeddings(
            create_vectors_df(spark, [*singletons, *duplicates, (None, [1.0, 2.0], 1)])
        ),
        expected,
    )


def test_empty_input(spark):
    assert group_embeddings(create_vectors_df(spark, [])).collect() == []


def test_estimates_are_unbiased_over_rotations():
    unit_vectors = normalize_vectors(
        np.array([[1.0, 0, 0], [1, 1, 0], [0, 0, 1], [-3, 1, 1]])
    )
    codes = (
        encode(unit_vectors @ random_rotation(3, seed), np.arange(4) + seed)
        for seed in range(1500)
    )
    estimates = list(map(estimate_cosines, codes))
    assert np.mean(estimates, axis=0) == pytest.approx(
        unit_vectors @ unit_vectors.T, abs=0.01
    )


def test_bounds_keep_all_similar_pairs_and_prune_most_dissimilar_pairs():
    unit_vectors = normalize_vectors(make_clustered_vectors(900, 64))
    is_candidate = candidate_pair_mask(
        encode(unit_vectors @ random_rotation(64, 0), np.arange(900)), 0.98, 1e-6
    )
    assert is_candidate[unit_vectors @ unit_vectors.T >= 0.98].all()
    assert is_candidate[unit_vectors @ unit_vectors.T < 0.6].mean() < 0.001
