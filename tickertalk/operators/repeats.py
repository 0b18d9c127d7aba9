"""Detect and deduplicate posts that were delivered or stored more than once."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickertalk.functions.times import MICROS_PER_SECOND
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import first_per_key, with_preceding_max
from tickertalk.sources.scratch import materialize, materialize_step

DELIVERY_COLUMNS = ["delivery_id", "id", "connection_id", "received_at"]


def first_copies(posts: DataFrame) -> DataFrame:
    """Deduplicate by `post_id`, keeping the first stored row and adding its number of `copies`.

    Rows with a null `post_id` are all kept. Merged posts have no `row_id` and sort after any
    duplicate that has one.
    """
    order_by = struct(isnull("row_id"), "row_id")
    copy_count = F.count("*").alias("copies")
    deduplicated = first_per_key(
        posts.filter("post_id IS NOT NULL"), ["post_id"], order_by, copy_count
    )
    return deduplicated.union(
        posts.filter("post_id IS NULL").withColumn("copies", lit(1))
    )


def audit_connections(feed: DataFrame) -> DataFrame:
    """Break down each connection's deliveries into `new_posts`, `echoes` and `replays`.

    `echoes` counts duplicates within the connection. `replays` counts posts first delivered by
    another connection.
    """
    delivery_stats = materialize(
        feed.select(*DELIVERY_COLUMNS)
        .distinct()
        .groupBy("id", "connection_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivery_id").alias("first_delivery"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    new_post_counts = (
        delivery_stats.groupBy("id")
        .agg(min_by("connection_id", "first_delivery").alias("connection_id"))
        .groupBy("connection_id")
        .agg(F.count("*").alias("new_posts"))
    )
    connection_stats = delivery_stats.groupBy("connection_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("ids"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return (
        connection_stats.join(new_post_counts, "connection_id", "left")
        .fillna({"new_posts": 0})
        .selectExpr(
            "connection_id",
            "deliveries",
            "new_posts",
            "deliveries - ids AS echoes",
            "ids - new_posts AS replays",
            "first_received",
            "last_received",
        )
    )


def deduplicate_within_gap(
    deliveries: DataFrame, gap_seconds: int, hot_key_threshold: int = 50_000
) -> DataFrame:
    """Keep each ID's first delivery and any delivery more than `gap_seconds` after the last one kept.

    Whether a delivery is kept depends on the previously kept one, so each ID's deliveries are
    processed in order. IDs with more than `hot_key_threshold` deliveries are not collected into an
    array; they use a slower algorithm that gives the same result and is distributed across all tasks.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    events = deliveries.select(
        "id", unix_micros("received_at").alias("at"), "delivery_id", "connection_id"
    )
    hot_keys = materialize(
        events.groupBy("id").count().filter(col("count") > hot_key_threshold)
    )
    if hot_keys.isEmpty():
        deduplicated = _deduplicate_sequentially(events, gap_micros)
    else:
        with_counts = lookup_join(
            events, hot_keys, ["id"], "delivery_id", "left", fact_count="count"
        )
        deduplicated = _deduplicate_sequentially(
            with_counts.filter("count IS NULL"), gap_micros
        ).union(
            _deduplicate_by_pointer_doubling(
                with_counts.filter("count IS NOT NULL"), gap_micros
            )
        )
    return deduplicated.withColumn("received_at", timestamp_micros("at")).select(
        *DELIVERY_COLUMNS
    )


def _deduplicate_sequentially(events: DataFrame, gap_micros: int) -> DataFrame:
    """Deduplicate each ID's deliveries in a single pass over a sorted array."""
    delivery = struct("at", "delivery_id", "connection_id")
    sorted_events = events.groupBy("id").agg(
        sort_array(collect_list(delivery)).alias("all")
    )
    merge_expr = f"(passed, next) -> if(next.at > element_at(passed, -1).at + {gap_micros}, array_append(passed, next), passed)"
    return sorted_events.selectExpr(
        "id", f"inline(aggregate(all, slice(all, 1, 1), {merge_expr}))"
    )


def _deduplicate_by_pointer_doubling(events: DataFrame, gap_micros: int) -> DataFrame:
    """Deduplicate each ID's deliveries using pointer doubling.

    Each timestamp points to the first timestamp more than `gap_micros` after it. The deliveries to keep
    form the chain from the earliest one. Each iteration doubles both the known chain and the pointer distance.
    """
    key_cols = ["id", "at"]
    timestamps = materialize(
        events.groupBy(*key_cols).agg(
            F.min(struct("delivery_id", "connection_id")).alias("first")
        )
    )
    # Negate timestamps so that the nearest later one is a running maximum over preceding rows.
    points = timestamps.selectExpr(
        *key_cols,
        f"stack(2, -2 * at, -at, -2 * (at + {gap_micros}) - 1, NULL) AS (position, negated)",
    )
    nearest = with_preceding_max(points, "position", {"nearest": "negated"}, ["id"])
    pointers = materialize(
        nearest.filter("negated IS NULL AND nearest IS NOT NULL").selectExpr(
            *key_cols, "-nearest AS next"
        )
    )

    chain = timestamps.groupBy("id").agg(F.min("at").alias("at"))
    for step in count(1):
        if pointers.isEmpty():
            return timestamps.join(chain, key_cols).select(*key_cols, "first.*")
        chain = materialize_step(
            chain.union(chain.join(pointers, key_cols).select("id", "next")), step
        )
        doubled = lookup_join(
            pointers.selectExpr("id", "at AS origin", "next AS at"),
            pointers,
            key_cols,
            "origin",
        )
        pointers = materialize_step(
            doubled.selectExpr("id", "origin AS at", "next"), step
        )
