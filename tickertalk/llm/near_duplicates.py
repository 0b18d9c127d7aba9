"""Near-duplicate document clustering using bottom-k sketches (single-hash MinHash).

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index on the sketch values. Near duplicates share many values, so each document is
   indexed only under its rarest ones (prefix filtering), which keeps boilerplate out of most posting lists.
3. Instead of expanding posting lists into pairs, pick the most typical document of each list as its hub.
   Lists with the same hub form a neighbourhood, which is compared in tiles of bounded size. Candidates are
   filtered by the union sketch and verified by exact Jaccard similarity; only a spanning forest is emitted.
4. If a neighbourhood needs several tiles, replicate the hub to each, which resolves large clusters of near
   duplicates in linear time. Unmatched members are then compared with all their remaining candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tickertalk.llm.arrays import list_array, unpack_list_array, lengths_to_offsets
from tickertalk.llm.bottom_k import (
    SimilarityConfig,
    link_similar_sets,
    compute_shingle_sets,
)
from tickertalk.llm.components import find_connected_components, with_component_id
from tickertalk.llm.tables import (
    join_on_doc_id,
    skew_safe_join,
    deduplicate_by_id,
    apply_per_group,
    hash_bucket,
    checkpoint_to_storage,
    checkpoint_narrow,
    get_document_texts,
)
from tickertalk.llm.text import limit_batch_bytes

TILE_SHINGLES = 60_000

_BATCH_BYTES = 1 << 20
# Per-document overhead, in shingles, which limits how many short documents fit in one tile.
_ROW_SHINGLES = 100


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, given `doc_id` and `text` columns.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared by 64-bit
    hash. Texts are never truncated; null, empty and blank texts match nothing. Rows with a null id are
    dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty input gives an
    empty result.
    """
    docs = get_document_texts(docs)
    sketches = checkpoint_to_storage(_compute_sketches(docs, config), "sketches")
    exact_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    exact_groups = checkpoint_narrow(exact_groups, "classes")
    deduplicated = join_on_doc_id(
        sketches, exact_groups.selectExpr("first_id AS doc_id"), "left_semi"
    )

    min_overlap = least(_min_exact_overlap(config), lit(config.sketch_overlap()))
    members = _build_neighbourhoods(
        _build_prefix_postings(deduplicated, "sketch", min_overlap), tile_shingles
    )
    shingle_sets = checkpoint_to_storage(
        _compute_shingles(join_on_doc_id(docs, members, "left_semi"), config), "sets"
    )
    components = find_connected_components(
        _link_tiles(_assign_hub_tiles(members), shingle_sets, config)
    )

    unresolved = checkpoint_to_storage(
        join_on_doc_id(shingle_sets, _find_unresolved_members(members, components)),
        "unsettled",
    )
    if not unresolved.isEmpty():
        tiles = _assign_unmatched_tiles(unresolved, config, tile_shingles)
        components = find_connected_components(
            _link_tiles(tiles, unresolved.drop("component_id"), config).union(
                components
            )
        )

    with_first_id = sketches.drop("sketch").join(exact_groups, "fingerprint", "left")
    labelled = with_component_id(
        with_first_id.withColumn("first_id", coalesce("first_id", "doc_id")),
        "first_id",
        components,
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    canonical_ids = group_near_duplicates(docs, config).filter("kept").select("doc_id")
    return join_on_doc_id(docs, canonical_ids, "left_semi").to(docs.schema)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "sketch": _to_list_array(
                        [hashes[: config.sketch_size] for hashes in shingle_sets]
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, sketch array<long>",
    )


def _compute_shingles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            sizes = [len(hashes) for hashes in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "shingles": _to_list_array(shingle_sets),
                }
            )

    return docs.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, shingles array<long>"
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets([len(values) for values in arrays])
    )


def _min_exact_overlap(config: SimilarityConfig) -> Column:
    """Return the minimum number of shingles a document must share with a near duplicate."""
    return expr(f"({config.percent} * n_shingles + 99) div 100")


def _tiles_needed(n_shingles: Column, tile_shingles: int) -> Column:
    """Return the tile count for a group, capped at one tile per two documents even if they are very long."""
    tiles_by_size = ceil(F.sum(n_shingles + _ROW_SHINGLES) / tile_shingles)
    return least(tiles_by_size, ceil(count(n_shingles) / 2))


def _build_prefix_postings(
    docs: DataFrame, values_col: str, min_overlap: Column
) -> DataFrame:
    """Build prefix-filtered postings, so that any two documents with `min_overlap` common values share a list.

    With values sorted by ascending frequency, the first shared value is followed by at least
    `min_overlap - 1` more, so that many trailing values need not be indexed. `remaining` counts a document's
    values from the current one onwards, and `typicality` is high for documents with few unique values.
    """
    postings = docs.select(
        "doc_id",
        "n_shingles",
        size(values_col).alias("size"),
        explode(values_col).alias("value"),
    )
    shared = postings.join(
        checkpoint_to_storage(
            postings.groupBy("value").count().filter("count > 1"), "counts"
        ),
        "value",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("value")
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.select(
        "value",
        "doc_id",
        "n_shingles",
        row_number().over(frequency_window).alias("remaining"),
        (F.sum(log("count")).over(doc_window) / col("size")).alias("typicality"),
    )
    return checkpoint_to_storage(
        ranked.filter(col("remaining") >= min_overlap), "postings"
    )


def _most_typical(column: str) -> Column:
    return F.max(struct("typicality", column))[column]


def _build_neighbourhoods(postings: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair each `doc_id` with the `hub` of each of its posting lists, and the number of `tiles` that hub needs."""
    hubs = postings.groupBy("value").agg(
        _most_typical("doc_id").alias("hub"), count("*").alias("length")
    )
    hub_postings = skew_safe_join(
        postings, hubs.filter("length > 1").drop("length"), "value"
    )
    members = checkpoint_narrow(
        hub_postings.select("hub", "doc_id", "n_shingles").distinct(), "members"
    )
    tile_counts = members.groupBy("hub").agg(
        _tiles_needed(col("n_shingles"), tile_shingles).alias("tiles")
    )
    return checkpoint_narrow(
        skew_safe_join(members.drop("n_shingles"), tile_counts, "hub"), "neighbourhoods"
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its neighbourhood, and replicate the hub to every tile."""
    member_tile = array(hash_bucket("tiles", "doc_id"))
    tile = explode(
        when(col("doc_id") == col("hub"), _index_sequence("tiles")).otherwise(
            member_tile
        )
    )
    tiled = members.select("hub", tile.alias("tile"), "doc_id")
    return tiled.withColumns({"component_id": col("doc_id"), "probes": lit(True)})


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-tile neighbourhoods that still span multiple components."""
    multi_tile = with_component_id(members.filter("tiles > 1"), "doc_id", components)
    return (
        skew_safe_join(multi_tile, _find_multi_component_keys(multi_tile, "hub"), "hub")
        .select("doc_id", "component_id")
        .distinct()
    )


def _find_multi_component_keys(members: DataFrame, key: str) -> DataFrame:
    spans_components = F.min("component_id") != F.max("component_id")
    return (
        members.groupBy(key)
        .agg(spans_components.alias("spans"))
        .filter("spans")
        .select(key)
    )


def _assign_unmatched_tiles(
    unresolved: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Assign tiles so that each member outside its hub's component is compared with all its candidates.

    Postings are built from full shingle sets, whose overlap bounds are exact and so tighter than sketch bounds.
    """
    postings = _build_prefix_postings(
        unresolved, "shingles", _min_exact_overlap(config)
    )
    postings = postings.join(unresolved.select("doc_id", "component_id"), "doc_id")
    hub = _most_typical("component_id").alias("hub")
    min_shingles = F.min("n_shingles").alias("least")
    hubs = postings.groupBy("value").agg(hub, min_shingles)
    # Positional filter: a pair's overlap is at most either document's `remaining` at their first shared value.
    positional_filter = f"{100 + config.percent}L * remaining >= {config.percent} * (n_shingles + least)"
    candidates = checkpoint_narrow(
        skew_safe_join(postings, hubs, "value").filter(positional_filter), "entries"
    )
    members = skew_safe_join(
        candidates, _find_multi_component_keys(candidates, "value"), "value"
    )
    members = checkpoint_narrow(
        members.select("hub", "doc_id", "component_id", "n_shingles").distinct(),
        "members",
    )

    is_unmatched = col("component_id") != col("hub")
    grid = members.groupBy("hub").agg(
        _tiles_needed(when(is_unmatched, col("n_shingles")), tile_shingles).alias(
            "height"
        ),
        _tiles_needed(col("n_shingles"), tile_shingles).alias("width"),
    )
    row = hash_bucket("height", "doc_id")
    column = hash_bucket("width", "doc_id")
    width = col("width")
    column_tiles = transform(
        _index_sequence("height"), lambda row_index: row_index * width + column
    )
    row_tiles = transform(
        _index_sequence("width"), lambda column_index: row * width + column_index
    )
    tile = explode(
        when(is_unmatched, array_union(row_tiles, column_tiles)).otherwise(column_tiles)
    )
    tiled = skew_safe_join(members, grid, "hub").withColumn("tile", tile)
    is_probe = is_unmatched & (expr("tile div width") == row)
    return tiled.select(
        "hub", "tile", "doc_id", "component_id", is_probe.alias("probes")
    )


def _link_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges between the components within each tile, at most one per member."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component_id"].to_numpy()
        probes = np.flatnonzero(tile["probes"].to_numpy())
        hub_first_probes = probes[
            np.argsort(old_labels[probes] != tile["hub"][0].as_py(), kind="stable")
        ]
        new_labels = link_similar_sets(
            *unpack_list_array(tile["shingles"]), old_labels, hub_first_probes, config
        )
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    tiled_shingles = join_on_doc_id(shingle_sets.select("doc_id", "shingles"), tiles)
    return apply_per_group(
        tiled_shingles, ["hub", "tile"], find_edges, "node long, other long"
    )
