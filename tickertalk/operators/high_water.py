"""High-water mark filtering: a poll accepts only posts newer than every post seen by earlier polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, raise_error

from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_preceding_max
from tickertalk.sources.scratch import materialize

# High-water mark before the first poll.
INITIAL_HIGH_WATER_MARK = "2020-01-01 00:00:00"


def filter_after_mark(posts: DataFrame, mark: str) -> DataFrame:
    """Return posts whose `created_date` is strictly after `mark`. The filter is pushed down to the scan."""
    return posts.filter(col("created_date") > mark)


def with_high_water_marks(
    posts: DataFrame, initial_mark: str = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Add the high-water marks before and after each post's `arrival_batch`. A null batch raises an error."""
    batches = posts.groupBy("arrival_batch").agg(
        count("*").alias("rows"), F.max("created_date").alias("newest")
    )
    missing_batch_error = raise_error(
        lit("some posts have no arrival_batch; poll the table as a plain one")
    )
    batches = batches.withColumn(
        "arrival_batch", coalesce("arrival_batch", missing_batch_error)
    )
    marks = (
        with_preceding_max(batches, "arrival_batch", {"mark_before": "newest"})
        .withColumn("mark_before", greatest("mark_before", lit(initial_mark)))
        .selectExpr(
            "arrival_batch",
            "rows",
            "mark_before",
            "greatest(mark_before, newest) AS mark_after",
        )
    )
    return lookup_join(
        posts, materialize(marks), ["arrival_batch"], "row_id", fact_count="rows"
    ).drop("rows")


def accepted_posts(
    posts: DataFrame, initial_mark: str = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Return posts that pass the high-water mark filter, with their batch's updated mark as `high_water`."""
    # Posts at or before the initial mark can neither be accepted nor advance the mark.
    with_marks = with_high_water_marks(
        filter_after_mark(posts, initial_mark), initial_mark
    )
    return (
        with_marks.filter("created_date > mark_before")
        .drop("mark_before")
        .withColumnRenamed("mark_after", "high_water")
    )


def missed_posts(
    posts: DataFrame, initial_mark: str = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Return posts dropped by the high-water mark filter, with the `mark` in effect and the `reason`."""
    reason = expr(
        "CASE WHEN created_date IS NULL THEN 'undated' WHEN created_date = mark THEN 'same_second' ELSE 'late' END"
    )
    with_marks = (
        with_high_water_marks(posts, initial_mark)
        .drop("mark_after")
        .withColumnRenamed("mark_before", "mark")
    )
    return with_marks.filter("created_date IS NULL OR created_date <= mark").withColumn(
        "reason", reason
    )


def summarize_polls(
    posts: DataFrame, initial_mark: str = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Return each batch's total and accepted post counts, and the high-water marks before and after it."""
    return (
        with_high_water_marks(posts, initial_mark)
        .groupBy("arrival_batch", "mark_before", "mark_after")
        .agg(
            count("*").alias("posts"),
            expr("count_if(created_date > mark_before) AS accepted"),
        )
        .select("arrival_batch", "posts", "accepted", "mark_before", "mark_after")
    )
