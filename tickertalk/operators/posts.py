"""Filters and transformations for posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from tickertalk.functions.times import (
    created_date,
    epoch_to_date,
    event_time,
    hour_start,
    build_time_columns,
)

# Community to track when none is specified.
DEFAULT_COMMUNITY = "wallstreetbets"


def filter_by_community(
    posts: DataFrame, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Return posts from the given community (case-sensitive)."""
    return posts.filter(col("community") == community)


def with_post_day(posts: DataFrame) -> DataFrame:
    """Add the UTC creation date as `post_day`, dropping posts without a valid timestamp."""
    return posts.withColumn("post_day", epoch_to_date("created_utc")).filter(
        "post_day IS NOT NULL"
    )


def with_post_hour(posts: DataFrame) -> DataFrame:
    """Add the creation time truncated to the hour as `hour_start`, dropping posts without a timestamp."""
    return posts.withColumn("hour_start", hour_start("created_utc")).filter(
        "hour_start IS NOT NULL"
    )


def feed_to_raw_posts(feed: DataFrame) -> DataFrame:
    """Map feed deliveries to the raw table schema, using the delivery hour as `arrival_batch`."""
    time_cols = build_time_columns("created_utc")
    return feed.select(
        col("delivery_id").alias("row_id"),
        hour_start(unix_seconds("received_at")).alias("arrival_batch"),
        col("received_at").alias("stored_at"),
        col("id").alias("post_id"),
        "community",
        "title",
        time_cols["created_utc"].alias("created_utc"),
        col("selftext").alias("text"),
        time_cols["created_date"].alias("created_date"),
    )


def repair_timestamps(posts: DataFrame) -> DataFrame:
    """Add `event_time`, recompute `created_date` in UTC, and flag rows whose date changed as `repaired`."""
    utc_date = created_date("created_utc")
    return posts.withColumns(
        {
            "event_time": event_time("created_utc"),
            "created_date": utc_date,
            "repaired": ~utc_date.eqNullSafe(col("created_date")),
        }
    )
