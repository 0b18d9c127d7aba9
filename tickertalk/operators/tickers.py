"""Reports on the tracked stock tickers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    unix_seconds,
    window,
)

from tickertalk.functions.arrays import count_occurrences
from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked, top_stock
from tickertalk.functions.labels import SENTIMENTS
from tickertalk.functions.times import (
    SECONDS_PER_HOUR,
    event_time,
    floor_div,
    valid_epoch_seconds,
)
from tickertalk.operators.ordering import top_n
from tickertalk.sources.tables import single_row_df

SESSION_KEY = ["community", "stock"]


def count_mentions_per_post(
    posts: DataFrame,
    keep_cols: Sequence[str] = (),
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
) -> DataFrame:
    """Return one row per post and mentioned `stock`, with its number of `mentions` in that post."""
    return (
        posts.select(*keep_cols, tracked.ticker_mentions("text").alias("found"))
        .withColumn("stock", explode(array_distinct("found")))
        .select(
            *keep_cols,
            "stock",
            count_occurrences("found", col("stock")).alias("mentions"),
        )
    )


def _mention_and_post_aggs() -> list[Column]:
    return [F.sum("mentions").alias("mentions"), count("*").alias("posts")]


def rank_tickers(
    posts: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Rank tickers by mention count, omitting those with no mentions."""
    counts = (
        count_mentions_per_post(posts, tracked=tracked)
        .groupBy("stock")
        .agg(*_mention_and_post_aggs())
    )
    return top_n(counts, len(tracked.tickers), desc("mentions"), "stock")


def top_ticker_per_group(
    posts: DataFrame,
    group_cols: Sequence[str],
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
) -> DataFrame:
    """Return the most mentioned ticker per group, keeping groups with no mentions."""
    stock = col("stock")
    top_ticker = top_stock(
        {ticker: count_if(stock == ticker) for ticker in tracked.tickers}
    )
    return (
        posts.select(
            *group_cols, explode_outer(tracked.ticker_mentions("text")).alias("stock")
        )
        .groupBy(*group_cols)
        .agg(top_ticker.alias("leader"), count("stock").alias("all_mentions"))
        .select(*group_cols, "leader.*", "all_mentions")
    )


def hourly_trend(
    posts: DataFrame,
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
    lookback_hours: int = 24,
    spike_factor: int = 3,
    min_spike_mentions: int = 5,
) -> DataFrame:
    """Count mentions per `stock` and `hour_start`, flagging spikes against the mean of the preceding hours."""
    # Bucket hours into blocks of the lookback length and replicate each hour into the next block, so
    # no window partition contains more than two blocks.
    lookback_window = (
        Window.partitionBy("stock", "block")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    source_block = floor_div("hour", lookback_hours)
    mentions = col("mentions")
    prior_mentions = col("prior_mentions")
    return (
        count_mentions_per_post(posts, ["hour_start"], tracked)
        .groupBy("stock", "hour_start")
        .agg(F.sum("mentions").alias("mentions"))
        .withColumn(
            "share", mentions / F.sum("mentions").over(Window.partitionBy("hour_start"))
        )
        .withColumn("hour", floor_div("hour_start", SECONDS_PER_HOUR))
        .withColumn("block", explode(array(source_block, source_block + 1)))
        .withColumn(
            "prior_mentions", coalesce(F.sum("mentions").over(lookback_window), lit(0))
        )
        .filter(col("block") == source_block)
        .withColumn(
            "is_spike",
            (mentions >= min_spike_mentions)
            & (mentions * lookback_hours > prior_mentions * spike_factor),
        )
        .drop("hour", "block")
    )


def compare_title_and_body_mentions(
    posts: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Count the posts that mention each tracked ticker in the title only, the body only or both."""
    stock = col("stock")
    mention_counts = (
        posts.select(
            tracked.ticker_mentions("title").alias("title"),
            tracked.ticker_mentions("text").alias("body"),
        )
        .withColumn("stock", explode(array_union("title", "body")))
        .select(
            "stock",
            count_occurrences("title", stock).alias("title"),
            count_occurrences("body", stock).alias("body"),
        )
    )
    zero_counts = single_row_df(
        posts.sparkSession, explode(lit(list(tracked.tickers))), lit(0), lit(0)
    )
    return (
        mention_counts.union(zero_counts)
        .groupBy("stock")
        .agg(
            expr("count_if(title > 0 AND body = 0) AS title_only"),
            expr("count_if(title = 0 AND body > 0) AS body_only"),
            expr("count_if(title > 0 AND body > 0) AS title_and_body"),
            F.sum("title").alias("title_mentions"),
            F.sum("body").alias("body_mentions"),
        )
    )


def daily_net_sentiment(
    posts: DataFrame, labels: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Count posts by `true_label` and compute the net sentiment score per `stock` and `post_day`."""
    labelled = count_mentions_per_post(posts, ["row_id", "post_day"], tracked).join(
        labels, "row_id", "left"
    )
    label = col("true_label")
    counts = labelled.groupBy("stock", "post_day").agg(
        *[
            count_if(label == sentiment).alias(f"{sentiment}_posts")
            for sentiment in SENTIMENTS
        ],
        count_if(label.isNull()).alias("unlabelled_posts"),
    )
    net_score_expr = "try_divide(positive_posts - negative_posts, positive_posts + negative_posts + neutral_posts)"
    return counts.withColumn("net_score", expr(net_score_expr))


def sliding_window_counts(
    posts: DataFrame,
    window_seconds: int,
    slide_seconds: int,
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
) -> DataFrame:
    """Count mentions and posts per `stock` in sliding event-time windows."""
    mention_events = count_mentions_per_post(
        posts.withColumn("event_time", event_time("created_utc")),
        ["event_time"],
        tracked,
    )
    windows = mention_events.groupBy(
        window("event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
        "stock",
    )
    counts = windows.agg(*_mention_and_post_aggs())
    return counts.select(
        unix_seconds("window.start").alias("window_start"), "stock", "mentions", "posts"
    )


def session_slots(
    posts: DataFrame, gap_seconds: int, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Aggregate mentions per community and ticker into slots of `gap_seconds`. A slot never spans two sessions."""
    timestamped_posts = posts.withColumn(
        "at", valid_epoch_seconds("created_utc")
    ).filter("at IS NOT NULL")
    slots = count_mentions_per_post(
        timestamped_posts, ["community", "at"], tracked
    ).groupBy(*SESSION_KEY, expr(f"at DIV {gap_seconds} AS slot"))
    return slots.agg(
        F.min("at").alias("first_utc"),
        F.max("at").alias("last_utc"),
        *_mention_and_post_aggs(),
    )


def sessionize(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge time slots into sessions that end after more than `gap_seconds` of inactivity.

    Window partition size is bounded by the time range, regardless of a community's post volume.
    """
    slot_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    return (
        slots.withColumn(
            "starts", col("first_utc") - lag("last_utc").over(slot_window) > gap_seconds
        )
        .withColumn("session", count_if("starts").over(slot_window))
        .groupBy(*SESSION_KEY, "session")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            F.sum("posts").alias("posts"),
            F.sum("mentions").alias("mentions"),
        )
        .drop("session")
    )
