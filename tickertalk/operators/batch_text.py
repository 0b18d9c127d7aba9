"""Concatenate each batch's post texts into the format stored in the metrics history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
)

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.text import has_text, null_to_empty, build_whole_word_pattern
from tickertalk.operators.ordering import with_row_index, with_preceding_sum

SEGMENT_CHARS = 4 << 20

# Slightly below Spark's 2 GB row size limit.
MAX_TEXT_BYTES = 2**31 - 2**20


def _concat_ordered_texts() -> Column:
    """Concatenate a group's texts with spaces, ordered by `created_utc` (nulls first) and then `row_id`."""
    post = struct("created_utc", "row_id", null_to_empty("text").alias("text"))
    return array_join(sort_array(collect_list(post))["text"], " ")


def build_text_segments(
    posts: DataFrame, key: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Split each batch's text at post boundaries into segments of about `segment_chars` characters.

    Concatenating a batch's segments with spaces, ordered by `segment`, gives its full text. No task holds
    more than one segment at a time, regardless of batch size.
    """
    # Struct equality is null-safe, so the join keeps posts with a null timestamp or row id.
    posts = posts.select(
        key,
        "created_utc",
        "row_id",
        "text",
        struct(key, "created_utc", "row_id").alias("order"),
    )
    sizes = posts.groupBy(key, "order").agg(
        F.sum(length(null_to_empty("text")) + 1).alias("chars")
    )
    offsets = with_preceding_sum(
        with_row_index(sizes, "order", "place"),
        "place",
        {"chars_before": "chars"},
        [key],
    )
    segments = offsets.selectExpr(
        "order", f"chars_before DIV {segment_chars} AS segment"
    )
    posts_by_segment = posts.join(segments, "order").groupBy(key, "segment")
    return posts_by_segment.agg(
        count("*").alias("posts"), _concat_ordered_texts().alias("post_text")
    )


def concat_batch_texts(
    posts: DataFrame,
    key: str,
    segment_chars: int = SEGMENT_CHARS,
    max_bytes: int = MAX_TEXT_BYTES,
) -> DataFrame:
    """Concatenate each batch's texts into a single value for export to a metrics history.

    Segments are sorted and concatenated in parallel, and only the final merge of a batch's segments runs
    in a single task. A batch larger than `max_bytes` raises `ValueError` before any text is shuffled.
    """
    sizes = posts.groupBy(key).agg(
        F.sum(octet_length(null_to_empty("text")) + 1).alias("bytes")
    )
    if oversized := sizes.filter(col("bytes") > max_bytes).first():
        raise ValueError(
            f"the text of {key} {oversized[key]} is too large for one value; use batch_text_segments"
        )
    sorted_texts = sort_array(collect_list(struct("segment", "post_text")))["post_text"]
    batches = build_text_segments(posts, key, segment_chars).groupBy(key)
    batch_texts = batches.agg(
        F.sum("posts").alias("posts"), array_join(sorted_texts, " ").alias("post_text")
    )
    return batch_texts.withColumn("text_chars", length("post_text").cast("long"))


def get_text_previews(
    metrics: DataFrame, max_chars: int = 100, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Return a preview of each stored text, with flags for whether the full text contains any word or ticker."""
    text = null_to_empty("post_text")
    return metrics.select(
        "metric_id",
        substring(text, 1, max_chars).alias("preview"),
        length(text).cast("long").alias("text_chars"),
        has_text(text).alias("has_text"),
        text.rlike(build_whole_word_pattern(tracked.tickers)).alias("has_ticker"),
    )
