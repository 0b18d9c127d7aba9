"""Bounded-size sketches for approximate distinct counts, frequent terms and id membership tests."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
)

from tickertalk.functions.text import tokens
from tickertalk.operators.entities import explode_entity_occurrences
from tickertalk.operators.joins import lookup_join, shuffle_partitions

# 2^14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# An id sets two bits in each of a block's four 64-bit words. At twelve ids per block, this uses
# under three bytes per id and gives a false positive rate of about 1 in 3,000.
FILTER_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
IDS_PER_BLOCK = 12
BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("blocks", "block", *FILTER_WORD_COLUMNS)
)


def build_entity_sketches(
    posts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exact `occurrences` and a mergeable HyperLogLog `sketch` of entities per group and `kind`."""
    grouped = explode_entity_occurrences(posts, group_cols).groupBy(*group_cols, "kind")
    return grouped.agg(
        count("*").alias("occurrences"),
        hll_sketch_agg("entity", HLL_PRECISION).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*group_cols).agg(hll_union_agg("sketch").alias("sketch"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Replace each `sketch` with its `estimate` of the number of distinct entities."""
    return sketches.withColumn("estimate", hll_sketch_estimate("sketch")).drop("sketch")


def estimate_rolling_distinct_counts(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct counts over a rolling window ending on each sketch's day; `days` counts days with data."""
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    merged = exploded.groupBy(
        date_add("post_day", "age").alias("post_day"), "kind"
    ).agg(
        F.min("age").alias("youngest"),
        count("*").cast("int").alias("days"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return estimate_distinct_counts(merged.filter("youngest = 0").drop("youngest"))


def frequent_terms(
    posts: DataFrame, stop_words: DataFrame, support: float = 0.001
) -> DataFrame:
    """Return all terms with a relative frequency of at least `support`, and none below half of it.

    Runs in one pass with a frequent-items sketch per task. With 10 / support counters, an `estimate`
    overcounts by at most 0.35 * support * `total_terms` and never undercounts.
    """
    num_counters = math.ceil(10 / support)
    words = posts.select("row_id", explode(tokens("text")).alias("word"))
    flagged = lookup_join(
        words, stop_words.withColumn("stop", lit(True)), ["word"], "row_id", "left"
    )
    # Merge the per-task sketches in two stages so that no single task receives them all. The second
    # stage groups by a constant because a global merge fails on empty input.
    merged = (
        flagged.filter("stop IS NULL")
        .groupBy(spark_partition_id() % shuffle_partitions(posts))
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            count("*").alias("terms"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("terms").alias("total_terms"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)})) AS (term, estimate)"
    return merged.selectExpr(top_k_expr, "total_terms").filter(
        col("estimate") >= 0.9 * support * col("total_terms")
    )


def _with_filter_bits(ids: DataFrame, id_col: str, num_blocks: int) -> DataFrame:
    """Add each id's Bloom filter `block` and a bitmask for each 64-bit word in that block."""
    masks = [
        f"shiftleft(1L, int(shiftright(bits, {12 * i}) & 63)) "
        f"| shiftleft(1L, int(shiftright(bits, {12 * i + 6}) & 63)) AS {word}_mask"
        for i, word in enumerate(FILTER_WORD_COLUMNS)
    ]
    hashed = ids.selectExpr(
        "*",
        f"pmod(xxhash64({id_col}), {num_blocks}) AS block",
        f"xxhash64(1, {id_col}) AS bits",
    )
    return hashed.selectExpr("*", *masks).drop("bits")


def build_bloom_filter(df: DataFrame, id_col: str) -> DataFrame:
    """Build a blocked Bloom filter over `id_col`, as a table with one row per block.

    The table is built and probed with shuffles, so it never has to fit in one machine's memory
    (Putze, Sanders and Singler 2007, "Cache-, Hash- and Space-Efficient Bloom Filters").
    """
    ids = df.select(id_col).dropna()
    num_blocks = ids.agg(approx_count_distinct(id_col)).first()[0] // IDS_PER_BLOCK + 1
    return (
        _with_filter_bits(ids, id_col, num_blocks)
        .groupBy(lit(num_blocks).cast("long").alias("blocks"), "block")
        .agg(*[bit_or(f"{word}_mask").alias(word) for word in FILTER_WORD_COLUMNS])
    )


def probe_bloom_filter(
    ids: DataFrame, id_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add a `maybe_seen` membership flag to distinct ids, with rare false positives and no false negatives."""
    first_block = bloom_filter.select("blocks").first()
    probes = _with_filter_bits(ids, id_col, first_block.blocks if first_block else 1)
    all_bits_set = " AND ".join(
        f"({word} & {word}_mask) <=> {word}_mask" for word in FILTER_WORD_COLUMNS
    )
    return probes.join(bloom_filter, "block", "left").selectExpr(
        *ids.columns, f"{all_bits_set} AS maybe_seen"
    )
