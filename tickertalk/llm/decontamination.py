"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from tickertalk.llm.positional_index import PositionalIndex, extract_terms
from tickertalk.llm.tables import deduplicate_by_id, checkpoint_to_storage

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct word n-grams of each item's `text` as (`item_id`, `phrase`) rows.

    A non-empty item shorter than `window_words` yields a single phrase.
    """
    items = benchmark.select("item_id", extract_terms("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("terms", start, window_words), " ")
    )
    return items.select("item_id", explode(windows).alias("phrase")).distinct()


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for every indexed document.

    `n_hit` counts the words covered by any match of a benchmark window, and `item_ids` lists the sorted,
    distinct ids of the matched items. `slop` is the number of extra words allowed within a match. An item
    with no words matches nothing; one with a null id counts toward `n_hit` but is not listed. Other columns
    are ignored, and an empty benchmark marks no documents as contaminated.
    """
    windows = checkpoint_to_storage(
        build_benchmark_windows(benchmark, window_words), "windows"
    )
    matches = checkpoint_to_storage(index.search(windows, slop), "matches")

    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hit_counts = (
        matches.select("doc_id", newly_covered.alias("fresh"))
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    matched_items = (
        matches.select("doc_id", "phrase").distinct().join(windows, "phrase")
    )
    items_per_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    report = (
        index.documents()
        .join(hit_counts, "doc_id", "left")
        .join(items_per_doc, "doc_id", "left")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate documents by id and drop those that match a benchmark window, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    matches = PositionalIndex.build(docs).search(
        build_benchmark_windows(benchmark, window_words)
    )
    contaminated_ids = checkpoint_to_storage(
        matches.select("doc_id").distinct(), "leaks"
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti").to(docs.schema)
