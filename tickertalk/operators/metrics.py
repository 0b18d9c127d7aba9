"""Core metrics per batch: post counts, distinct users, communities and links, and keyword totals.

Metrics are computed in two stages. `count_items` counts the *items* in each batch: every raw mention,
plus one marker per post, keyword match and ticker mention. `summarize_item_counts` aggregates those
counts into one row per batch. The text is scanned once, the main shuffle is keyed by item so that a
large batch is distributed across all tasks, and partial counts for a batch can be merged exactly later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, expr, lit

from tickertalk.functions.entities import (
    DEFAULT_TRACKED_TERMS,
    Tracked,
    community_mentions,
    mention_kind,
    extract_mentions,
    top_stock,
    urls,
    user_mentions,
)
from tickertalk.functions.text import quote_sql_string

POST_ITEM = "#posts"

# Maps each entity kind to its distinct count column. `referenced_posts` counts communities.
DISTINCT_COUNT_COLUMNS = {
    "user": "mentioned_users",
    "community": "referenced_posts",
    "url": "urls_shared",
}
REACTION_COLUMNS = tuple(DISTINCT_COUNT_COLUMNS.values())
TOTAL_REACTIONS_EXPR = " + ".join(REACTION_COLUMNS) + " AS total_reactions"


def metric_columns(tracked: Tracked = DEFAULT_TRACKED_TERMS) -> list[str]:
    return ["posts", *REACTION_COLUMNS, *tracked.keywords]


def metrics_schema(
    tracked: Tracked = DEFAULT_TRACKED_TERMS, with_tickers: bool = False
) -> str:
    """Return the DDL schema of the metric columns produced by `summarize_item_counts`."""
    fields = ", ".join(f"{name} bigint" for name in metric_columns(tracked))
    return (
        f"{fields}, ticker_mentions bigint, tickers map<string,bigint>"
        if with_tickers
        else fields
    )


def with_entities_and_keywords(
    posts: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS, text_col: str = "text"
) -> DataFrame:
    """Add each post's `mentions`, `communities`, `urls` and keyword counts."""
    entity_cols = {
        "mentions": user_mentions(text_col),
        "communities": community_mentions(text_col),
        "urls": urls(text_col),
    }
    return posts.withColumns(entity_cols | tracked.keyword_counts(text_col))


def search(
    posts: DataFrame,
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
    text_col: Column | str = "text",
) -> DataFrame:
    """Add the `written_mentions` and keyword count columns used by `count_items`."""
    return posts.withColumns(
        {"written_mentions": extract_mentions(text_col)}
        | tracked.keyword_counts(text_col)
    )


def count_items(
    posts: DataFrame,
    key_cols: Sequence[str],
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
    with_tickers: bool = False,
    searched: bool = False,
) -> DataFrame:
    """Return one row per key and `item`, with its occurrence count `n`.

    Set `searched` if `search` has already been applied. The text column is then needed only for tickers.
    """
    if not searched:
        posts = search(posts, tracked)
    item_arrays = [array(lit(POST_ITEM)), col("written_mentions")]
    item_arrays += [
        expr(f"array_repeat('#{name}', {name})") for name in tracked.keywords
    ]
    if with_tickers:
        item_arrays.append(tracked.ticker_mentions("text"))
    exploded = posts.select(*key_cols, explode(concat(*item_arrays)).alias("item"))
    return exploded.groupBy(*key_cols, "item").agg(count("*").alias("n"))


def merge_item_counts(
    item_counts: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial counts into one row per key and item."""
    return item_counts.groupBy(*key_cols, "item").agg(
        F.sum("n").alias("n"), *extra_aggs
    )


def summarize_item_counts(
    item_counts: DataFrame,
    key_cols: Sequence[str],
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
    with_tickers: bool = False,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one metrics row per key. `with_tickers` adds `ticker_mentions` and the `tickers` map."""

    def sum_expr(item: str) -> str:
        return f"sum(if(item = {quote_sql_string(item)}, n, 0))"

    agg_exprs = [f"{sum_expr(POST_ITEM)} AS posts"]
    agg_exprs += [
        f"count_if(kind = '{kind}') AS {name}"
        for kind, name in DISTINCT_COUNT_COLUMNS.items()
    ]
    agg_exprs += [f"{sum_expr('#' + name)} AS {name}" for name in tracked.keywords]
    if with_tickers:
        map_entries = ", ".join(
            f"{quote_sql_string(ticker)}, {sum_expr(ticker)}"
            for ticker in tracked.tickers
        )
        agg_exprs += [
            f"{' + '.join(map(sum_expr, tracked.tickers))} AS ticker_mentions",
            f"map({map_entries}) AS tickers",
        ]
    return (
        item_counts.withColumn("kind", mention_kind(col("item")))
        .groupBy(*key_cols)
        .agg(*map(expr, agg_exprs), *extra_aggs)
    )


def compute_metrics_by_key(
    posts: DataFrame, key_cols: Sequence[str], tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Compute one metrics row for each key that has posts."""
    return summarize_item_counts(
        count_items(posts, key_cols, tracked), key_cols, tracked
    )


def community_day_rollup(
    posts: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Compute metrics by `community` and `post_day`, by each alone and overall, with exact distinct counts."""
    item_counts = count_items(posts, ["community", "post_day"], tracked)
    grains = [["community", "post_day"], ["community"], ["post_day"], []]
    grain = expr(
        "CASE 2 * grouping(community) + grouping(post_day) "
        "WHEN 0 THEN 'community_day' WHEN 1 THEN 'community' WHEN 2 THEN 'day' ELSE 'all' END"
    )
    rollup = item_counts.groupingSets(
        [[*columns, "item"] for columns in grains], "community", "post_day", "item"
    )
    rollup = rollup.agg(F.sum("n").alias("n"), grain.alias("grain"))
    return summarize_item_counts(rollup, ["grain", "community", "post_day"], tracked)


def compute_kpis(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS, weighted: bool = False
) -> DataFrame:
    """Compute overall KPIs from metrics rows that include ticker counts. Empty input returns no rows.

    `weighted` multiplies each batch's reactions by its ticker mention count, with a minimum weight of 1.
    """
    weight = "greatest(ticker_mentions, 1)" if weighted else "1"
    tickers = col("tickers")
    top_ticker = top_stock(
        {ticker: F.sum(tickers[ticker]) for ticker in tracked.tickers}
    )
    totals = metrics.agg(
        F.sum("posts").alias("posts"),
        count("*").alias("batches"),
        *[expr(f"sum({name} * {weight}) AS {name}") for name in REACTION_COLUMNS],
        top_ticker["top_stock"].alias("top_stock"),
    )
    return totals.filter("batches > 0").selectExpr(
        "posts", "batches", *REACTION_COLUMNS, TOTAL_REACTIONS_EXPR, "top_stock"
    )
