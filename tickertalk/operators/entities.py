"""Reports on the users, communities and links mentioned in posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tickertalk.functions.entities import (
    ENTITY_KINDS,
    community_mentions,
    mention_entity,
    mention_kind,
    extract_mentions,
    url_host,
    urls,
    user_mentions,
)
from tickertalk.operators.ordering import top_n_per_group
from tickertalk.sources.tables import single_row_df


def explode_entity_occurrences(
    posts: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entity occurrence, with its `kind` and `entity`."""
    return _split_mention(
        posts.select(*keep_cols, explode(extract_mentions("text")).alias("mention"))
    )


def _split_mention(df: DataFrame) -> DataFrame:
    mention = col("mention")
    return df.withColumns(
        {"kind": mention_kind(mention), "entity": mention_entity(mention)}
    ).drop("mention")


def posexplode_entities(posts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Like `explode_entity_occurrences`, but add a 1-based `pos` within each post and kind."""
    entity_arrays = array(
        user_mentions("text"), community_mentions("text"), urls("text")
    )
    by_kind = explode(map_from_arrays(lit(list(ENTITY_KINDS)), entity_arrays)).alias(
        "kind", "found"
    )
    return (
        posts.select(*keep_cols, by_kind)
        .select(*keep_cols, "kind", posexplode("found").alias("pos", "entity"))
        .withColumn("pos", col("pos") + 1)
    )


def explode_with_first_flag(
    df: DataFrame, array_col: str, output_col: str, key_field: str | None = None
) -> DataFrame:
    """Explode an array column, flagging one occurrence of each value per input row as `first_in_post`.

    Counting the flags gives the number of posts containing a value without shuffling by post. For
    arrays of structs, values are compared by `key_field`, which must be the struct's first field.
    """
    field_path = f".{key_field}" if key_field else ""
    is_first = expr(
        f"pos = 0 OR {output_col}{field_path} != {array_col}[pos - 1]{field_path}"
    )
    with_sorted_array = df.withColumn(array_col, sort_array(array_col))
    # A non-outer explode would make Spark evaluate the array a second time, in an inferred filter.
    exploded = with_sorted_array.select(
        "*", posexplode_outer(array_col).alias("pos", output_col)
    ).filter("pos IS NOT NULL")
    return exploded.withColumn("first_in_post", is_first).drop(array_col, "pos")


def distinct_totals(posts: DataFrame, batch_col: str = "arrival_batch") -> DataFrame:
    """Return the occurrence count, global distinct count and sum of per-batch distinct counts for each kind."""
    mention_counts = (
        posts.select(batch_col, explode(extract_mentions("text")).alias("mention"))
        .groupBy(batch_col, "mention")
        .count()
        .groupBy("mention")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("batch_sum"))
        .withColumn("kind", mention_kind(col("mention")))
        .selectExpr("kind", "occurrences", "1 AS distinct_total", "batch_sum")
    )
    sum_cols = mention_counts.columns[1:]
    zero_counts = single_row_df(
        posts.sparkSession,
        explode(lit(list(ENTITY_KINDS))),
        *[lit(0) for _ in sum_cols],
    )
    return (
        mention_counts.union(zero_counts)
        .groupBy("kind")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def most_mentioned(posts: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` entities of each kind, ranked by the number of posts that mention them."""
    counts = (
        explode_with_first_flag(
            posts.select(extract_mentions("text").alias("found")), "found", "mention"
        )
        .groupBy("mention")
        .agg(count_if("first_in_post").alias("posts"), count("*").alias("mentions"))
    )
    ranked = top_n_per_group(
        _split_mention(counts),
        ["kind"],
        top_n,
        desc("posts"),
        desc("mentions"),
        "entity",
    )
    return ranked.select("kind", "place", "entity", "posts", "mentions")


def host_counts(posts: DataFrame) -> DataFrame:
    """Count links, distinct URLs, posts and communities for each linked `host`."""
    links = transform(
        urls("text"), lambda url: struct(url_host(url).alias("host"), url.alias("url"))
    )
    return (
        explode_with_first_flag(
            posts.select("community", links.alias("links")), "links", "link", "host"
        )
        .select("link.*", "community", "first_in_post")
        .filter("host != ''")
        .groupBy("host")
        .agg(
            count("*").alias("links"),
            count_distinct("url").alias("distinct_urls"),
            count_if("first_in_post").alias("posts"),
            count_distinct("community").alias("communities"),
        )
    )


def cumulative_distinct_counts(posts: DataFrame) -> DataFrame:
    """Return the daily, first-seen and cumulative distinct entity counts for each kind and `post_day`."""
    # In both windows, each partition holds at most one row per day.
    daily_mentions = posts.select(
        "post_day", explode(extract_mentions("text")).alias("mention")
    ).distinct()
    is_new = col("post_day") == F.min("post_day").over(Window.partitionBy("mention"))
    return (
        daily_mentions.withColumn("is_new", is_new)
        .groupBy(mention_kind(col("mention")).alias("kind"), "post_day")
        .agg(count("*").alias("day_distinct"), count_if("is_new").alias("day_new"))
        .withColumn(
            "total_distinct",
            F.sum("day_new").over(Window.partitionBy("kind").orderBy("post_day")),
        )
    )
