"""Graph analysis of cross-community references and user co-mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_if, greatest, least, lower, transform

from tickertalk.functions.entities import community_mentions, user_mentions
from tickertalk.operators.entities import explode_with_first_flag
from tickertalk.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from tickertalk.operators.posts import DEFAULT_COMMUNITY


def community_edges(posts: DataFrame) -> DataFrame:
    """Count `mentions` and `posts` per lowercased `source` and `target` community, excluding self-references."""
    mentions = posts.filter("community IS NOT NULL").select(
        lower("community").alias("source"),
        transform(community_mentions("text"), lower).alias("found"),
    )
    return (
        explode_with_first_flag(mentions, "found", "target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("mentions"), count_if("first_in_post").alias("posts"))
    )


def flag_mutual_edges(posts: DataFrame) -> DataFrame:
    """Return the community edges, flagged as `mutual` where the reverse edge also exists."""
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    edges = community_edges(posts).withColumn(
        "mutual", count("*").over(pair_window) == 2
    )
    return edges.withColumnsRenamed(
        {"source": "from_community", "target": "to_community"}
    )


def community_page_rank(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each community's PageRank `score` and number of `referrers`, weighting edges by post count."""
    edges = community_edges(posts).selectExpr("source", "target", "posts AS weight")
    return page_rank(edges, damping).toDF("community", "score", "referrers")


def find_reachable_communities(
    posts: DataFrame, start: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Return the communities reachable from `start`, with their minimum `hops` and predecessor `via`."""
    return breadth_first_search(community_edges(posts), start.lower()).toDF(
        "community", "hops", "via"
    )


def find_user_components(posts: DataFrame) -> DataFrame:
    """Return each mentioned user with their connected component in the co-mention graph."""
    # Linking every user in a post to the first one yields the same components as linking all pairs.
    star_edges = posts.select(user_mentions("text").alias("users")).selectExpr(
        "get(users, 0) AS source", "explode(array_distinct(users)) AS target"
    )
    return connected_components(star_edges).toDF(
        "user_name", "group_name", "group_size"
    )
