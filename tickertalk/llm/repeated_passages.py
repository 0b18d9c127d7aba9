"""Remove all but the first occurrence of each long substring in a corpus, using suffix arrays.

This is the exact-substring deduplication of Lee et al. (2022), "Deduplicating training data makes
language models better", without a global suffix array:

1. Passages are sharded by anchor key (`home`, see `anchors`), which all occurrences of a substring share.
2. Each shard builds a suffix array. Adjacent suffixes with a long common prefix start with the same
   substring, and all but the earliest occurrence are duplicates.
3. A key too large for one shard is split across several. Each emits its distinct substrings as sorted runs,
   and runs from different shards are merged by binary search, one bounded hash bucket per task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnull,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from tickertalk.functions.arrays import let
from tickertalk.llm.anchors import find_candidate_passages
from tickertalk.llm.arrays import mix64, concat_ranges, run_offsets, run_starts
from tickertalk.llm.blocks import pack_columns, unpack_columns
from tickertalk.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    uint64_sort_keys,
    merge_runs,
    build_suffix_array,
)
from tickertalk.llm.tables import (
    join_on_doc_id,
    apply_per_group,
    hash_bucket,
    checkpoint_to_storage,
    get_document_texts,
)
from tickertalk.llm.text import to_byte_buffer

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 1 << 20

_SHARDS_PER_PARTITION = 16
# A shard emits duplicate spans and, if its key is split across shards, one sorted run per merge bucket (`share`).
_SHARD_RESULT_SCHEMA = "doc_id long, start long, end long, home long, share long, strings binary, places binary"
_SORTED_RUN_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "share": pa.int64(),
        "strings": pa.binary(),
        "places": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then start offset. Substrings may overlap, never cross documents,
    and are matched against the original input. Each output row has `doc_id`, `n_bytes`, the maximal `removed`
    spans as `start` and `end`, and the `kept` bytes, which are binary because a span may split a character.

    Null text is treated as empty, and long texts are split across as many shards as needed. Rows with a null
    id are dropped, duplicate ids keep the text that sorts last, other columns are ignored, and empty input
    produces empty output.
    """
    if length < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    texts = get_document_texts(docs).withColumn("text", col("text").cast("binary"))
    shards = _assign_shards(texts, length, shard_bytes)
    shard_results = checkpoint_to_storage(
        apply_per_group(
            shards,
            ["home", "shard"],
            partial(_find_repeats_in_shard, length),
            _SHARD_RESULT_SCHEMA,
        ),
        "findings",
    )
    runs = shard_results.filter("strings IS NOT NULL")
    cross_shard_spans = apply_per_group(
        runs,
        ["home", "share"],
        partial(_merge_bucket_runs, length),
        "doc_id long, start long, end long",
    )
    spans = (
        shard_results.filter("doc_id IS NOT NULL")
        .select("doc_id", "start", "end")
        .union(cross_shard_spans)
    )

    texts_with_spans = join_on_doc_id(
        texts, checkpoint_to_storage(_merge_overlapping_spans(spans), "spans"), "left"
    )
    return texts_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        when(isnull("removed"), col("text"))
        .otherwise(let(col("text"), _strip_removed_spans))
        .alias("kept"),
    )


def _assign_shards(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return passages with their `text` and `shard`. Small `home` keys share shards; large keys get their own."""
    max_substrings = max(shard_bytes // 16, length)
    candidates = checkpoint_to_storage(
        find_candidate_passages(texts, length, shard_bytes * _SHARDS_PER_PARTITION),
        "passages",
    )
    passages = candidates.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {max_substrings}L)) AS skipped"
    ).selectExpr(
        "doc_id",
        "home",
        "start + skipped AS start",
        f"least(count - skipped, {max_substrings}) + {length - 1} AS size",
    )
    bytes_per_key = checkpoint_to_storage(
        passages.groupBy("home").agg(F.sum("size").alias("load")), "loads"
    )
    small_key_bytes = (
        bytes_per_key.filter(col("load") <= shard_bytes)
        .selectExpr("coalesce(sum(load), 0)")
        .first()[0]
    )
    num_shared_shards = 2 * small_key_bytes // shard_bytes + 1

    num_shards = ceil(col("load") / shard_bytes)
    is_large = col("load") > shard_bytes
    shard = when(is_large, hash_bucket(num_shards, "doc_id", "start")).otherwise(
        hash_bucket(num_shared_shards, "home")
    )
    anchor_key = when(is_large, col("home"))
    route = struct(
        "start",
        "size",
        anchor_key.alias("home"),
        shard.alias("shard"),
        num_shards.alias("shards"),
    )
    routes = checkpoint_to_storage(
        passages.join(bytes_per_key, "home")
        .groupBy("doc_id")
        .agg(collect_list(route).alias("routes")),
        "routes",
    )

    def extract_passages(text: Column) -> Column:
        return transform(
            "routes",
            lambda passage: passage.withField(
                "text", substr(text, passage.start + 1, passage.size)
            ),
        )

    return (
        join_on_doc_id(texts, routes)
        .select("doc_id", inline(let(col("text"), extract_passages)))
        .drop("size")
    )


def _find_repeats_in_shard(length: int, passages: pa.Table) -> pa.Table:
    """Find a shard's duplicate substrings. Sorting in corpus order gives first occurrences the smallest positions."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_byte_buffer(passages["text"])
    suffix_array = build_suffix_array(data, depth=length)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)

    is_candidate = np.zeros(len(data), bool)
    is_candidate[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    fits_in_passage = is_candidate[suffix_array]
    first_positions = np.minimum.reduceat(
        suffix_array[fits_in_passage],
        np.flatnonzero(run_starts(group_ids[fits_in_passage])),
    )
    is_candidate[first_positions] = False

    def to_doc_locations(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(offsets, positions, "right") - 1
        return (
            passages["doc_id"].to_numpy()[rows],
            (passages["start"].to_numpy() - offsets[:-1])[rows] + positions,
        )

    anchor_key = passages["home"][0].as_py()
    num_shards = passages["shards"][0].as_py()
    runs = (
        []
        if anchor_key is None
        else list(
            _partition_sorted_runs(
                data,
                first_positions,
                to_doc_locations(first_positions),
                length,
                anchor_key,
                4 * num_shards,
            )
        )
    )
    spans = _build_spans(*to_doc_locations(np.flatnonzero(is_candidate)), length)
    return pa.concat_tables(
        [spans, pa.Table.from_pylist(runs, _SORTED_RUN_SCHEMA)],
        promote_options="default",
    )


def _partition_sorted_runs(
    data: np.ndarray,
    positions: np.ndarray,
    locations: tuple[np.ndarray, ...],
    length: int,
    anchor_key: int,
    num_buckets: int,
) -> Iterator[dict]:
    """Hash-partition sorted substrings by content, preserving the sort order within each bucket."""
    words = uint64_sort_keys(data).view(np.int64)
    hashes = np.zeros(len(positions), np.int64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes + words[positions + min(offset, length - 8)])
    bucket_ids = hashes % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    for start, end in pairwise(run_offsets(run_starts(bucket_ids[order]))):
        rows = order[start:end]
        compressed_strings = zstandard.compress(
            sliding_window_view(data, length)[positions[rows]].tobytes(), 1
        )
        packed_locations = pack_columns(*(column[rows] for column in locations))
        yield {
            "home": anchor_key,
            "share": bucket_ids[rows[0]],
            "strings": compressed_strings,
            "places": packed_locations,
        }


def _merge_bucket_runs(length: int, runs: pa.Table) -> pa.Table:
    duplicates = merge_runs(
        SortedRun(
            np.frombuffer(zstandard.decompress(run["strings"]), f"S{length}"),
            np.column_stack(unpack_columns(run["places"])),
        )
        for run in runs.to_pylist()
    )
    return _build_spans(*duplicates[np.lexsort(duplicates.T[::-1])].T, length)


def _build_spans(doc_ids: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    """Convert sorted substring locations to byte spans, merging consecutive start offsets into one span."""
    runs = run_offsets(run_starts(doc_ids, starts - np.arange(len(starts))))
    return pa.table(
        {
            "doc_id": doc_ids[runs[:-1]],
            "start": starts[runs[:-1]],
            "end": starts[runs[1:] - 1] + length,
        }
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into the sorted array `removed`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_apart", col("start") > max_previous_end)
    flagged = flagged.withColumn("run", count_if("is_apart").over(doc_window))
    merged = flagged.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _strip_removed_spans(text: Column) -> Column:
    """Concatenate the bytes outside the `removed` spans, via hex because `array_join` does not support binary."""
    starts = array_prepend("removed.end", 0)
    ends = array_append("removed.start", F.length(text))
    hex_segments = zip_with(
        starts, ends, lambda start, end: F.hex(substr(text, start + 1, end - start))
    )
    return unhex(array_join(hex_segments, ""))
