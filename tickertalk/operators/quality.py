"""Data quality reports for the raw table and the metrics history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
)

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.text import has_text
from tickertalk.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    created_date,
    floor_div,
    timestamp_to_date,
    valid_epoch_seconds,
)
from tickertalk.operators.metrics import REACTION_COLUMNS, with_entities_and_keywords


def count_daily_defects(posts: DataFrame) -> DataFrame:
    """Count rows per ingestion day that would break the metrics, be excluded from them or inflate them."""
    posts = posts.withColumn("stored_day", timestamp_to_date("stored_at"))
    daily_counts = posts.groupBy("stored_day").agg(
        count("*").alias("posts"),
        count_if(isnull("post_id")).alias("missing_id"),
        count_if(isnull("created_date")).alias("missing_date"),
        count_if(isnull("text")).alias("null_text"),
        count_if(isnotnull("text") & ~has_text("text")).alias("blank_text"),
        count_if(col("created_date") != created_date("created_utc")).alias(
            "date_mismatch"
        ),
    )
    # Every row with an ID is a duplicate except the first, which counts towards the day it was stored.
    first_seen_counts = (
        posts.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(min_by("stored_day", "row_id").alias("stored_day"))
        .groupBy("stored_day")
        .agg(count("*").alias("firsts"))
    )
    duplicate_count = F.expr("posts - missing_id - coalesce(firsts, 0)")
    return (
        daily_counts.join(first_seen_counts, "stored_day", "left")
        .withColumn("repeats", duplicate_count)
        .drop("firsts")
    )


def find_outages(posts: DataFrame, min_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Find ingestion gaps longer than `min_seconds` and count the posts created during each."""
    # An outage cannot fit inside a bucket of `min_seconds`, so one row per bucket is enough. The
    # window's input then scales with the time range rather than the number of posts.
    time_buckets = posts.groupBy(
        floor_div(unix_micros("stored_at"), min_seconds * MICROS_PER_SECOND).alias(
            "slot"
        )
    ).agg(F.min("stored_at").alias("gap_end"), F.max("stored_at").alias("last"))
    gaps = (
        time_buckets.select(
            lag("last").over(Window.orderBy("slot")).alias("gap_start"), "gap_end"
        )
        .withColumn("micros", unix_micros("gap_end") - unix_micros("gap_start"))
        .filter(col("micros") > min_seconds * MICROS_PER_SECOND)
    )
    first_second = unix_seconds("gap_start") + 1
    last_second = floor_div(unix_micros("gap_end") - 1, MICROS_PER_SECOND)
    gap_days = gaps.withColumns(
        {"first_second": first_second, "last_second": last_second}
    ).withColumn(
        "gap_day",
        explode(
            sequence(
                floor_div("first_second", SECONDS_PER_DAY),
                floor_div("last_second", SECONDS_PER_DAY),
            )
        ),
    )
    posts_per_second = (
        posts.groupBy("created_utc")
        .count()
        .withColumn("day", floor_div("created_utc", SECONDS_PER_DAY))
    )
    created_in_gap = F.expr(
        "day = gap_day AND created_utc BETWEEN first_second AND last_second"
    )
    return (
        gap_days.join(posts_per_second, created_in_gap, "left")
        .groupBy(
            "gap_start",
            "gap_end",
            floor_div("micros", MICROS_PER_SECOND).alias("gap_seconds"),
        )
        .agg(coalesce(F.sum("count"), lit(0)).alias("posts_created"))
    )


def ingestion_lag_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of creation-to-storage lag, in seconds, per ingestion day.

    The relative rank error is 1/`accuracy`.
    """
    lags = posts.select(
        timestamp_to_date("stored_at").alias("stored_day"),
        (unix_seconds("stored_at") - valid_epoch_seconds("created_utc")).alias("lag"),
    )
    daily_stats = (
        lags.filter("lag IS NOT NULL")
        .groupBy("stored_day")
        .agg(
            count("*").alias("posts"),
            percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("lags"),
            F.max("lag").alias("max_lag"),
        )
    )
    quantiles = ["lags[0] AS p50_lag", "lags[1] AS p90_lag", "lags[2] AS p99_lag"]
    return daily_stats.selectExpr("stored_day", "posts", *quantiles, "max_lag")


def find_metric_mismatches(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Return one row per stored metric that is null or differs from the value recomputed from `post_text`."""
    stored = metrics.select(
        "metric_id",
        "post_text",
        struct(*REACTION_COLUMNS, *tracked.keywords).alias("row"),
    )
    entity_cols = ("mentions", "communities", "urls")
    recount_exprs = {
        name: f"size(array_distinct({entity_col}))"
        for name, entity_col in zip(REACTION_COLUMNS, entity_cols)
    }
    recount_exprs |= {name: name for name in tracked.keywords}
    stack_args = ", ".join(
        f"'{name}', row.{name}, bigint({expr})" for name, expr in recount_exprs.items()
    )
    return (
        with_entities_and_keywords(stored, tracked, "post_text")
        .selectExpr(
            "metric_id",
            f"stack({len(recount_exprs)}, {stack_args}) AS (figure, stored, recounted)",
        )
        .filter("NOT stored <=> recounted")
    )
