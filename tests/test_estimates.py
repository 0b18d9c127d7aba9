"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support.expected import QUERIES
from tests.support.tables import create_df, read_rows, run_sql, write_table
from tickertalk.jobs.models import DailySketches, SeenIds
from tickertalk.operators.sketches import (
    build_entity_sketches,
    estimate_distinct_counts,
    frequent_terms,
)
from tickertalk.plans import sql
from tickertalk.plans.words import TERM_TOTALS_SQL
from tickertalk.sources.tables import RAW_POSTS, SUBMISSIONS
from tickertalk.streaming.mentions import DistinctEntityEstimates


@pytest.fixture(params=["odd_data", "sample_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def daily_entities(data_dir: str) -> dict[tuple, list[str]]:
    entities_sql = sql.unnest_entities(sql.DATED_POSTS)
    _, rows = run_sql(
        f"SELECT post_day, kind, list(entity) FROM {entities_sql} GROUP BY ALL",
        data_dir,
    )
    return {(day, kind): entities for day, kind, entities in rows}


def test_daily_distinct_entities(spark, data_dir):
    rows = QUERIES["approx_distinct_entities"](spark, data_dir).collect()
    actual = {(day, kind): metrics for day, kind, *metrics in rows}
    assert actual == {
        key: [len(entities), approx_count(len(set(entities)))]
        for key, entities in daily_entities(data_dir).items()
    }


def assert_rolling_estimates(result_df, data_dir):
    daily = daily_entities(data_dir)
    expected = {}
    for day, kind in daily:
        window = [
            daily[key]
            for days_ago in range(7)
            if (key := (day - timedelta(days_ago), kind)) in daily
        ]
        expected[day, kind] = [len(window), approx_count(len(set().union(*window)))]
    assert {
        (day, kind): metrics for day, kind, *metrics in result_df.collect()
    } == expected


def test_rolling_distinct_entities(spark, data_dir):
    assert_rolling_estimates(
        QUERIES["approx_rolling_distinct_entities"](spark, data_dir), data_dir
    )


def test_daily_sketches_handle_overlapping_loads(spark, odd_data, tmp_path):
    posts_df = RAW_POSTS.load(spark, odd_data)
    daily_sketches = DailySketches(spark, str(tmp_path))
    daily_sketches.add(posts_df.filter("arrival_batch < 200"))
    daily_sketches.add(posts_df.filter("arrival_batch > 50"))
    assert_rolling_estimates(daily_sketches.rolling(), odd_data)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sketches_df = build_entity_sketches(
        spark.range(600_000).selectExpr("concat('/u/n', id DIV 2) AS text")
    )
    assert len(sketches_df.first().sketch) < 17_000
    assert tuple(estimate_distinct_counts(sketches_df).first()) == (
        "user",
        600_000,
        approx_count(300_000),
    )


def test_streaming_estimates_survive_restart(spark, data_dir, tmp_path):
    posts = read_rows(RAW_POSTS, data_dir)
    for part in range(2):
        write_table(RAW_POSTS, tmp_path / "raw" / f"{part}.parquet", posts[part::2])
        restarted_df = DistinctEntityEstimates(spark, str(tmp_path / "job")).catch_up(
            str(tmp_path / "raw")
        )
    counts_sql = f"SELECT kind, count(*), count(DISTINCT entity) FROM {sql.unnest_entities('raw_posts')} GROUP BY 1"
    expected = [
        (kind, n, approx_count(distinct))
        for kind, n, distinct in sorted(run_sql(counts_sql, data_dir)[1])
    ]
    for result_df in (
        restarted_df,
        QUERIES["stream_approx_distinct_entities"](spark, data_dir),
    ):
        assert sorted(map(tuple, result_df.collect())) == expected


def assert_frequent_terms(result_df, counts):
    total = sum(counts.values())
    reported = {row.term: row for row in result_df.collect()}
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= reported.keys()
    for term, row in reported.items():
        assert row.total_terms == total
        assert counts[term] >= 0.0005 * total
        assert abs(row.estimate - counts[term]) <= 0.0005 * total


def test_frequent_terms(spark, data_dir):
    counts = {term: n for term, n, _ in run_sql(TERM_TOTALS_SQL, data_dir)[1]}
    assert_frequent_terms(QUERIES["approx_frequent_terms"](spark, data_dir), counts)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    text_expr = "concat('the rare', id, if(id % 900 = 0, ' above', ''), if(id % 2100 = 0, ' below', '')) AS text"
    posts_df = spark.range(378_000).selectExpr("id AS row_id", text_expr)
    counts = {f"rare{i}": 1 for i in range(378_000)} | {"above": 420, "below": 180}
    assert_frequent_terms(
        frequent_terms(posts_df, create_df(spark, "word string", [("the",)])), counts
    )


def test_arrival_lag(spark, data_dir):
    lag_expr = "floor(epoch(stored_at))::BIGINT - created_utc"
    lags_sql = f"SELECT {sql.STORED_DAY}, list_sort(list({lag_expr})) FROM {sql.DATED_POSTS} GROUP BY 1"
    lags_by_day = dict(run_sql(lags_sql, data_dir)[1])
    rows = QUERIES["approx_arrival_lag"](spark, data_dir).collect()
    assert sorted(row.stored_day for row in rows) == sorted(lags_by_day)
    for day, post_count, *quantiles, max_lag in rows:
        lags = lags_by_day[day]
        assert (post_count, max_lag) == (len(lags), lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(bisect_left(lags, value) + 1, bisect_right(lags, value) + 1)
            assert any(
                abs(rank - probability * post_count) <= 0.001 * post_count + 1
                for rank in ranks
            )


def test_seen_ids(spark, data_dir):
    stored_ids = {row["post_id"] for row in read_rows(RAW_POSTS, data_dir)}
    deliveries = defaultdict(set)
    for row in read_rows(SUBMISSIONS, data_dir):
        deliveries[row["id"]].add(row["delivery_id"])
    rows = QUERIES["approx_seen_ids"](spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (post_id, len(ids)) for post_id, ids in deliveries.items()
    )
    assert {row.maybe_seen for row in rows if row.id in stored_ids} == {True}
    false_positive_flags = [row.maybe_seen for row in rows if row.id not in stored_ids]
    assert sum(false_positive_flags) <= max(3, 0.01 * len(false_positive_flags))


def test_persisted_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr(
        "id AS delivery_id", "lpad(id, 8, '0') AS id"
    )
    SeenIds(spark, str(tmp_path)).rebuild(
        ids_df.filter("delivery_id < 100000").selectExpr("id AS post_id")
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 4 * 100_000
    )
    maybe_seen_df = SeenIds(spark, str(tmp_path)).check(ids_df).filter("maybe_seen")
    assert maybe_seen_df.filter("id < '00100000'").count() == 100_000
    assert maybe_seen_df.filter("id >= '00100000'").count() < 100
