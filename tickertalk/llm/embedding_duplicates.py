"""Cluster near-duplicate embeddings, filtering candidates with binary codes and verifying them in float64.

1. Collapse exact duplicates into one vector with a copy count.
2. Randomly rotate each vector and store it as a binary code with its correction factor.
3. Use random-hyperplane LSH to partition each label into cells (buckets) of about one tile, with enough
   independent bands that a similar pair is likely to collide. Oversized cells span multiple tiles.
4. Select candidate pairs in each tile, using confidence bounds computed from the codes alone.
5. Fetch full vectors only to verify candidates. Each tile returns counts and a spanning forest, not pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tickertalk.llm.arrays import list_array, unpack_list_array
from tickertalk.llm.binary_codes import (
    QuantizedVectors,
    encode,
    candidate_pair_mask,
    random_rotation,
    normalize_vectors,
)
from tickertalk.llm.components import (
    find_connected_components,
    merge_labels,
    with_component_id,
)
from tickertalk.llm.tables import (
    skew_safe_join,
    deduplicate_by_id,
    apply_per_group,
    hash_bucket,
    checkpoint_to_storage,
)
from tickertalk.llm.text import from_byte_buffer, to_byte_buffer

_CELL_KEYS = ["space", "band", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_CODES_SCHEMA = "vec_id long, space long, signs binary, factor double, levels binary, step double, cells array<long>"
_CANDIDATES_SCHEMA = (
    "space long, band int, cell long, low long, high long, vec_id long, partners binary"
)


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Cosine similarity threshold and search settings for near-duplicate detection.

    LSH and the binary code filter each have a false negative rate of at most `miss_probability` for a pair
    at the threshold, regardless of table size.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-6
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def hyperplanes(self, dimension: int, planes_per_band: int) -> np.ndarray:
        """Return hyperplane normals indexed `[band, coordinate, plane]`, with enough bands for `miss_probability`."""
        collision_probability = (
            1 - math.acos(self.threshold) / math.pi
        ) ** planes_per_band
        num_bands = (
            math.ceil(
                math.log(self.miss_probability) / math.log1p(-collision_probability)
            )
            if planes_per_band
            else 1
        )
        return np.random.default_rng(
            [self.seed, dimension, planes_per_band]
        ).standard_normal((num_bands, dimension, planes_per_band))


def group_embeddings(
    vectors: DataFrame, rule: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Cluster embeddings by linking those with the same label and a cosine similarity at or above the threshold.

    Reads `vec_id`, `embedding` and `label`, ignoring other columns. Returns `vec_id`, `n_links` (the number
    of directly linked vectors), `component_id` (the smallest id in the connected component) and `kept`.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions are not compared. Rows with a null id are dropped,
    and duplicate ids resolve to the row with the greatest label and vector. Empty input gives empty output.
    """
    df = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    df = deduplicate_by_id(df, "vec_id", "label", "embedding")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    hash_cols = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    df = df.withColumn("fingerprint", when(is_valid, struct(*hash_cols)))

    first_values = [first(name).alias(name) for name in ("label", "embedding")]
    unique_vectors = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    unique_vectors = checkpoint_to_storage(
        unique_vectors.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies"), *first_values
        ),
        "classes",
    )

    candidates = apply_per_group(
        _assign_tiles(_encode_vectors(unique_vectors, rule), rule),
        _TILE_KEYS,
        partial(_find_candidate_pairs, rule),
        _CANDIDATES_SCHEMA,
    )
    candidate_vectors = candidates.join(
        unique_vectors.select("vec_id", "copies", "embedding"), "vec_id"
    )
    edges = checkpoint_to_storage(
        apply_per_group(
            candidate_vectors,
            _TILE_KEYS,
            partial(_verify_candidate_pairs, rule),
            "node long, other long, links long",
        ),
        "links",
    )

    link_counts = edges.groupBy(col("node").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    components = with_component_id(
        unique_vectors.join(link_counts, "vec_id", "left"),
        "vec_id",
        find_connected_components(edges),
    )
    components = components.selectExpr(
        "fingerprint", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    return skew_safe_join(
        df.select("vec_id", "fingerprint"), components, "fingerprint", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def _encode_vectors(
    unique_vectors: DataFrame, rule: CosineSimilarityConfig
) -> DataFrame:
    """Quantize the vectors and checkpoint their codes.

    `space` identifies the vectors with the same label and dimension, and `cells` holds one LSH cell per band.
    """
    vectors = unique_vectors.select(
        "vec_id", "label", size("embedding").alias("dimension"), "embedding"
    )
    planes_per_band = greatest(ceil(log2(count("*") / rule.tile_rows)), lit(0)).alias(
        "planes"
    )
    spaces = vectors.groupBy("label", "dimension").agg(
        F.min("vec_id").alias("space"), planes_per_band
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch["dimension"].to_numpy(), batch["planes"].to_numpy()]
            )
            for shape in np.unique(shapes, axis=0):
                yield _encode_same_dimension_batch(
                    batch.filter((shapes == shape).all(axis=1)), *shape.tolist(), rule
                )

    return checkpoint_to_storage(
        skew_safe_join(vectors, spaces, ["label", "dimension"])
        .drop("label")
        .mapInArrow(encode_batches, _CODES_SCHEMA),
        "codes",
    )


def _encode_same_dimension_batch(
    batch: pa.RecordBatch,
    dimension: int,
    planes_per_band: int,
    rule: CosineSimilarityConfig,
) -> pa.RecordBatch:
    unit_vectors = normalize_vectors(
        unpack_list_array(batch["embedding"])[0].reshape(-1, dimension)
    )
    codes = encode(
        unit_vectors @ random_rotation(dimension, rule.seed), batch["vec_id"].to_numpy()
    )
    cells = (
        (unit_vectors @ rule.hyperplanes(dimension, planes_per_band) > 0)
        @ (1 << np.arange(planes_per_band))
    ).T
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"],
            "space": batch["space"],
            "signs": _as_binary(codes.signs),
            "factor": codes.factors,
            "levels": _as_binary(codes.levels),
            "step": codes.steps,
            "cells": list_array(
                cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
            ),
        }
    )


def _assign_tiles(codes: DataFrame, rule: CosineSimilarityConfig) -> DataFrame:
    """Split each cell into blocks and replicate each row to every tile (`low`, `high` block pair) with its block."""
    cell_members = codes.select("*", posexplode("cells").alias("band", "cell"))
    cell_sizes = cell_members.groupBy(*_CELL_KEYS).count().filter("count > 1")
    cell_members = skew_safe_join(
        cell_members,
        cell_sizes.select(
            *_CELL_KEYS, ceil(col("count") / rule.tile_rows).alias("blocks")
        ),
        _CELL_KEYS,
    )
    tile_members = cell_members.withColumn("block", hash_bucket("blocks", "vec_id"))
    tile_members = tile_members.withColumn(
        "facing", explode(expr("sequence(0L, blocks - 1)"))
    )
    earlier_cells = F.slice("cells", 1, col("band"))
    return tile_members.withColumns(
        {
            "low": least("block", "facing"),
            "high": greatest("block", "facing"),
            "cells": earlier_cells,
        }
    )


def _find_candidate_pairs(rule: CosineSimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the tile's vectors that are in a candidate pair, each with a `partners` bitmask over them in id order."""
    tile = tile.sort_by("vec_id")
    levels = _as_matrix(tile["levels"]).view(np.int8)
    codes = QuantizedVectors(
        _as_matrix(tile["signs"]),
        tile["factor"].to_numpy(),
        levels,
        tile["step"].to_numpy(),
    )
    pair_mask = np.triu(
        candidate_pair_mask(codes, rule.threshold, rule.miss_probability), 1
    )

    # To avoid double counting, keep a pair only in the tile of its two blocks, in the first band where it collides.
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= _pairwise_not_equal(tile["block"].to_numpy())
    for earlier_cells in unpack_list_array(tile["cells"])[0].reshape(len(tile), -1).T:
        pair_mask &= _pairwise_not_equal(earlier_cells)
    pair_mask |= pair_mask.T
    candidate_rows = np.flatnonzero(pair_mask.any(axis=1))
    partners = np.packbits(pair_mask[np.ix_(candidate_rows, candidate_rows)], axis=1)
    return (
        tile.select([*_TILE_KEYS, "vec_id"])
        .take(candidate_rows)
        .append_column("partners", _as_binary(partners))
    )


def _verify_candidate_pairs(rule: CosineSimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Returns each vector's link count, weighted by its neighbors' copy counts, and the smallest id in its
    component within the tile.
    """
    tile = tile.sort_by("vec_id")
    unit_vectors = normalize_vectors(
        unpack_list_array(tile["embedding"])[0].reshape(len(tile), -1)
    )
    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    labels = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for row, bitmask in enumerate(_as_matrix(tile["partners"])):
        neighbors = np.flatnonzero(np.unpackbits(bitmask)[:row])
        neighbors = neighbors[
            unit_vectors[neighbors] @ unit_vectors[row] >= rule.threshold
        ]
        link_counts[row] += copy_counts[neighbors].sum()
        link_counts[neighbors] += copy_counts[row]
        merge_labels(labels, np.append(neighbors, row))
    return pa.table({"node": ids, "other": labels, "links": link_counts})


def _pairwise_not_equal(values: np.ndarray) -> np.ndarray:
    return values[:, None] != values


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(column)[0].reshape(len(column), -1)
