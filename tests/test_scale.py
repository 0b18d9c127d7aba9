"""Tests for code paths specific to large or skewed data, and for physical query plans."""

import re
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import brute_force
from tests.support.expected import QUERIES, assert_matches_reference
from tests.support.tables import (
    assert_same_rows,
    create_df,
    to_utc_datetime,
    write_dataset,
)
from tickertalk.operators import graphs
from tickertalk.operators.batch_text import build_text_segments, concat_batch_texts
from tickertalk.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    fits_broadcast,
    lookup_join,
)
from tickertalk.operators.ordering import (
    with_preceding_max,
    with_row_index,
    with_preceding_sum,
)
from tickertalk.operators.repeats import deduplicate_within_gap
from tickertalk.operators.terms import term_lists
from tickertalk.operators.watchlist import basket_pairs, with_anchors
from tickertalk.session import configured
from tickertalk.sources.tables import RAW_POSTS, STOP_WORDS, repartition_if_small


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "late_posts",
        "hourly_metrics_upsert",
        "stream_dedup_expiring",
        "document_term_counts",
        "cloud_weights",
        "watchlist_counts",
        "ticker_co_mentions",
        "community_influence_rank",
        "community_reach",
        "user_comention_groups",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, odd_data, nothing_fits, name
):
    assert_matches_reference(name, QUERIES[name](spark, odd_data), odd_data)


@pytest.fixture(scope="module")
def giant_post(tmp_path_factory) -> str:
    """Write a dataset with one synthetic post of over a million characters and mostly distinct mentions."""
    text = " ".join(
        f"/u/name{i} /r/place{i} https://host{i}.test GME again again"
        for i in range(20_000)
    )
    post = {
        "row_id": 1,
        "arrival_batch": 0,
        "community": "stocks",
        "created_utc": 0,
        "text": text,
    }
    return write_dataset(tmp_path_factory.mktemp("giant"), {RAW_POSTS: [post]})


@pytest.mark.parametrize(
    "name",
    [
        "batch_metrics",
        "url_host_counts",
        "community_reference_edges",
        "document_term_counts",
        "cloud_weights",
    ],
)
def test_large_post_is_not_truncated(spark, giant_post, name):
    assert (
        assert_matches_reference(name, QUERIES[name](spark, giant_post), giant_post) > 0
    )


def test_users_mentioned_in_large_post_form_one_group(spark, giant_post):
    groups = (
        QUERIES["user_comention_groups"](spark, giant_post)
        .groupBy("group_name", "group_size")
        .count()
    )
    assert_same_rows(groups, [("name0", 20_000, 20_000)])


def test_large_stop_word_list_is_joined_instead_of_inlined(
    spark, odd_data, nothing_fits
):
    result = term_lists(
        RAW_POSTS.load(spark, odd_data), STOP_WORDS.load(spark, odd_data), max_inline=2
    )
    assert_matches_reference("tokenize_posts", result, odd_data)


def test_broadcast_check_uses_size_in_bytes(spark):
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: "10000"}):
        assert fits_broadcast(spark.range(10).selectExpr("string(id) AS name"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 1000) AS name")
        )
        assert not fits_broadcast(spark.range(1_000))


def test_lookup_join_distributes_skewed_key_across_partitions(spark, nothing_fits):
    facts = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    lookup = spark.range(990).selectExpr("id AS key", "-id AS value")
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = lookup_join(facts, lookup, ["key"], "id", "left")
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert joined.filter("NOT value <=> if(key < 990, -key, NULL)").isEmpty()
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 6


def test_running_aggregates_are_correct_across_ranges_and_groups(spark):
    rng = Random(1)
    sort_keys = rng.sample(range(-(2**40), 2**40), 250) + [2**62 + i for i in range(50)]
    rows = [
        (rng.choice([0, 0, 1, sort_key]), sort_key, rng.choice([None, -1, 5, 90]))
        for sort_key in sort_keys
    ]
    df = create_df(spark, "team bigint, place bigint, n bigint", rows)
    preceding_values = [
        [n for g, k, n in rows if g == group and k < sort_key and n is not None]
        for group, sort_key, _ in rows
    ]
    running_sums = with_preceding_sum(df, "place", {"so_far": "n"}, ["team"]).select(
        "place", "so_far"
    )
    assert_same_rows(running_sums, zip(sort_keys, map(sum, preceding_values)))
    running_maxes = with_preceding_max(df, "place", {"so_far": "n"}, ["team"]).select(
        "place", "so_far"
    )
    assert_same_rows(
        running_maxes,
        [
            (sort_key, max(values, default=None))
            for sort_key, values in zip(sort_keys, preceding_values)
        ],
    )


def test_rows_are_numbered_across_partitions(spark):
    words = spark.range(5_000).selectExpr("string(id) AS word")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed = with_row_index(words, "word", "place")
    assert_same_rows(
        indexed.select("place", "word"), enumerate(sorted(map(str, range(5_000))))
    )


def test_concatenated_segments_match_full_text(spark, odd_data):
    segments = sorted(
        build_text_segments(
            RAW_POSTS.load(spark, odd_data), "arrival_batch", 500
        ).collect()
    )
    assert max(len(row.post_text) for row in segments) < 1_000
    for batch in QUERIES["concat_text"](spark, odd_data).collect():
        segment_texts = [
            row.post_text
            for row in segments
            if row.arrival_batch == batch.arrival_batch
        ]
        assert " ".join(segment_texts) == batch.post_text


def test_concat_batch_texts_combines_segments_and_enforces_size_limit(spark, odd_data):
    posts = RAW_POSTS.load(spark, odd_data)
    assert_matches_reference(
        "concat_text",
        concat_batch_texts(posts, "arrival_batch", segment_chars=100),
        odd_data,
    )
    with pytest.raises(ValueError, match="batch_text_segments"):
        concat_batch_texts(posts, "arrival_batch", max_bytes=100)


def test_phrase_anchors_avoid_shared_tokens(spark):
    phrases = create_df(
        spark,
        "needle string",
        [("the zq1",), ("the zq2",), ("zq3 the",), ("(!)",), ("a cashflow",)],
    )
    assert sorted(row.anchor for row in with_anchors(phrases).collect()) == [
        "(",
        "cashflow",
        "zq1",
        "zq2",
        "zq3",
    ]


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    basket = spark.sql("SELECT sequence(1, 1000) AS stocks, 1 AS count")
    partition_sizes = [
        row["count"]
        for row in basket_pairs(basket).groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1000 * 999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


@pytest.mark.parametrize("flood", [1, 20, 5_000])
def test_hot_key_deduplication_is_exact_for_any_skew_threshold(spark, flood):
    rng = Random(flood)
    seconds = [rng.randrange(400) for _ in range(900)] + [
        rng.randrange(450, 700) for _ in range(900)
    ]
    expected, window_end = [], -1
    for second, delivery_id in sorted(
        (second, delivery_id) for delivery_id, second in enumerate(seconds)
    ):
        if second > window_end:
            expected.append((delivery_id,))
            window_end = second + 100
    rows = [
        (delivery_id, "flood", 0, to_utc_datetime(second))
        for delivery_id, second in enumerate(seconds)
    ]
    rows += rows[:50] + [
        (-1, "once", 0, to_utc_datetime(7)),
        (-2, "twice", 0, to_utc_datetime(7)),
        (-3, "twice", 0, to_utc_datetime(107)),
    ]
    expected += [(-1,), (-2,)]
    deliveries = create_df(
        spark,
        "delivery_id bigint, id string, connection_id bigint, received_at timestamp",
        rows,
    )
    assert_same_rows(
        deduplicate_within_gap(deliveries, 100, flood).select("delivery_id"), expected
    )


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    edges = [(f"n{i:04}", f"n{i + 1:04}") for i in range(1_000)]
    edges += [("hub", f"leaf{i}") for i in range(500)] + [("alone", "alone")]
    components = graphs.connected_components(
        create_df(spark, "source string, target string", edges)
    )
    assert_same_rows(components, brute_force.connected_components(edges))


def test_bfs_has_no_depth_limit(spark):
    edges = [(f"n{i}", f"n{i + 1}") for i in range(25)] + [
        ("n25", "n0"),
        ("apart", "n3"),
    ]
    reachable = graphs.breadth_first_search(
        create_df(spark, "source string, target string", edges), "n0"
    )
    assert_same_rows(
        reachable, [(f"n{i}", i, f"n{i - 1}" if i else None) for i in range(26)]
    )


def test_bfs_materializes_only_the_frontier_at_each_hop(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = graphs.materialize

    def record_materialized_df(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", record_materialized_df)
    edges = [("a", "c"), ("a", "b"), ("b", "c"), ("c", "d"), ("b", "d"), ("d", "a")]
    reachable = graphs.breadth_first_search(
        create_df(spark, "source string, target string", edges), "a"
    )
    assert_same_rows(
        reachable, [("a", 0, None), ("b", 1, "a"), ("c", 1, "a"), ("d", 2, "b")]
    )
    assert [df.count() for df in materialized_dfs if "hops" in df.columns] == [
        1,
        2,
        1,
        0,
    ]


def test_page_rank_converges_on_closed_cycles(spark):
    edges = {
        ("a", "b"): 1,
        ("b", "a"): 1,
        ("c", "a"): 3,
        ("c", "d"): 1,
        ("d", "e"): 1,
        ("e", "d"): 9,
        ("c", "f"): 1,
    }
    edges_df = create_df(
        spark,
        "source string, target string, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    assert_same_rows(graphs.page_rank(edges_df), brute_force.page_rank(edges))


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df, "id") is df


def test_high_water_mark_filter_is_pushed_down(spark, sample_data):
    assert "GreaterThan(created_date,2025-03-20 12:00:00)" in get_physical_plan(
        QUERIES["posts_since"](spark, sample_data)
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("batch_metrics", {"created_utc", "text"}),
        ("community_daily_rollup", {"community", "created_utc", "text"}),
        ("distinct_entities", {"arrival_batch", "text"}),
        ("ticker_counts", {"text"}),
        ("trending_terms", {"created_utc", "text"}),
        ("top_entities", {"text"}),
        ("url_host_counts", {"community", "text"}),
        ("watchlist_counts", {"text"}),
        ("approx_arrival_lag", {"stored_at", "created_utc"}),
    ],
)
def test_posts_are_scanned_once_with_column_pruning(spark, sample_data, name, columns):
    read_schemas = re.findall(
        r"raw_posts.parquet.*ReadSchema: struct<(.*)>",
        get_physical_plan(QUERIES[name](spark, sample_data)),
    )
    assert [
        set(re.findall(r"(\w+):", schema)) - {"row_id"} for schema in read_schemas
    ] == [columns]


@pytest.mark.parametrize(
    "name", ["top_words_by_community", "trending_terms", "top_entities"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_data, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, sample_data)),
    )
