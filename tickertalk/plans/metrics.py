"""Batch and streaming queries for the core metrics by hour, arrival batch and community."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertalk.functions.entities import KEYWORDS
from tickertalk.jobs.metrics import PolledMetrics, UpsertedMetrics
from tickertalk.jobs.restatement import Restatement
from tickertalk.operators import batch_text
from tickertalk.operators.metrics import (
    REACTION_COLUMNS,
    community_day_rollup,
    with_entities_and_keywords,
    compute_metrics_by_key,
)
from tickertalk.operators.posts import with_post_day, with_post_hour
from tickertalk.plans import sql
from tickertalk.plans.inputs import load_repartitioned_posts
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import RAW_POSTS, SUBMISSIONS
from tickertalk.streaming.metrics import BatchMetrics, WindowMetrics

SECOND_LOAD_FROM = datetime(2025, 3, 17, 18, 30, tzinfo=timezone.utc)


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's mentioned users, communities and URLs, along with its keyword counts."""
    return with_entities_and_keywords(load_repartitioned_posts(spark, data_dir)).select(
        "row_id", "mentions", "communities", "urls", *KEYWORDS
    )


ENRICH_POSTS_SQL = f"""
    SELECT row_id, {sql.USERS} AS mentions, {sql.COMMUNITIES} AS communities, {sql.URLS} AS urls,
        {sql.keyword_count("nvda")}::INT AS nvidia_count,
        {sql.keyword_count("aapl")}::INT AS aapl_count,
        {sql.keyword_count("elon")}::INT AS elon_count
    FROM raw_posts"""


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, keywords and distinct users, communities and URLs per creation hour."""
    return compute_metrics_by_key(
        with_post_hour(load_repartitioned_posts(spark, data_dir)), ["hour_start"]
    )


BATCH_METRICS_SQL = (
    f"SELECT hour_start, {sql.METRICS} FROM {sql.HOURLY_POSTS} GROUP BY hour_start"
)


def community_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by community and day, with exact distinct counts for each subtotal and the grand total."""
    return community_day_rollup(
        with_post_day(load_repartitioned_posts(spark, data_dir))
    )


COMMUNITY_DAILY_ROLLUP_SQL = f"""
    SELECT ['community_day', 'community', 'day', 'all'][grouping(community, post_day) + 1] AS grain,
        community, post_day, {sql.METRICS}
    FROM {sql.DATED_POSTS} GROUP BY CUBE (community, post_day) HAVING count(*) > 0"""


def incremental_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the raw table for posts newer than the high-water mark and store one metrics row per arrival batch."""
    metrics_df = PolledMetrics(spark, scratch_path(spark, "polled_metrics")).poll(
        RAW_POSTS.path(data_dir)
    )
    return metrics_df.select(
        "arrival_batch", "posts", "high_water", *REACTION_COLUMNS, *KEYWORDS
    )


INCREMENTAL_METRICS_LOAD_SQL = f"""
    SELECT arrival_batch, count(*) AS posts, max(created_date) AS high_water, {sql.ENTITY_METRICS}
    FROM {sql.POSTS_WITH_HIGH_WATER_MARK} WHERE created_date > mark GROUP BY arrival_batch"""


def hourly_metrics_upsert(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert hourly metrics in two loads and report whether the second inserted, updated or kept each hour."""
    posts_df = with_post_hour(load_repartitioned_posts(spark, data_dir))
    metrics_table = UpsertedMetrics(
        spark, scratch_path(spark, "hourly_metrics"), "hour_start", with_tickers=False
    )
    metrics_table.add(posts_df.filter(col("stored_at") < second_load_from), load=0)
    metrics_table.add(posts_df.filter(col("stored_at") >= second_load_from), load=1)
    return metrics_table.changes(load=1)


HOURLY_METRICS_UPSERT_SQL = f"""
    SELECT hour_start, {sql.METRICS},
        CASE WHEN max(stored_at) < TIMESTAMPTZ '2025-03-17 18:30:00+00' THEN 'kept'
             WHEN min(stored_at) >= TIMESTAMPTZ '2025-03-17 18:30:00+00' THEN 'inserted'
             ELSE 'updated' END AS outcome
    FROM {sql.HOURLY_POSTS} GROUP BY hour_start"""


def metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled daily metrics alongside a restatement that adds missed posts and drops duplicates."""
    job = Restatement(spark, scratch_path(spark, "restatement"))
    return job.run(RAW_POSTS.load(spark, data_dir), SUBMISSIONS.load(spark, data_dir))


METRICS_RESTATEMENT_SQL = f"""
    SELECT * EXCLUDE (nvidia_count, aapl_count, elon_count) FROM (
        SELECT basis, post_day, {sql.METRICS} FROM (
            SELECT 'polled' AS basis, {sql.POST_DAY} AS post_day, text FROM {sql.POSTS_WITH_HIGH_WATER_MARK} WHERE created_date > mark
            UNION ALL SELECT 'restated', {sql.POST_DAY}, text FROM raw_posts
                QUALIFY post_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY post_id)
            UNION ALL SELECT 'restated', {sql.POST_DAY}, selftext FROM {sql.first_deliveries("id")}
                WHERE NOT EXISTS (FROM raw_posts WHERE post_id = id))
        GROUP BY basis, post_day)"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into one metrics row per arrival batch, including late and same-second posts."""
    return BatchMetrics(spark, scratch_path(spark, "batch_metrics")).catch_up(
        RAW_POSTS.path(data_dir)
    )


STREAM_BATCH_METRICS_SQL = f"""
    SELECT arrival_batch, {sql.METRICS}, sum(len({sql.tickers("text")}))::BIGINT AS ticker_mentions
    FROM raw_posts GROUP BY arrival_batch"""


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming metrics over hourly tumbling windows with ten minutes of allowed lateness."""
    job = WindowMetrics(spark, scratch_path(spark, "window_metrics"))
    job.catch_up(RAW_POSTS.path(data_dir))
    return job.finish()


STREAM_WINDOW_METRICS_SQL = f"""
    SELECT hour_start, {sql.METRICS} FROM {sql.HOURLY_POSTS}
    WHERE epoch_us(stored_at) <= (hour_start::HUGEINT + 4200) * 1000000 GROUP BY hour_start"""


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each arrival batch's post bodies into a single string, as stored in the metrics history."""
    return batch_text.concat_batch_texts(
        RAW_POSTS.load(spark, data_dir), "arrival_batch"
    )


CONCAT_TEXT_SQL = """
    SELECT arrival_batch, count(*) AS posts,
        string_agg(coalesce(text, ''), ' ' ORDER BY created_utc NULLS FIRST, row_id) AS post_text,
        length(post_text) AS text_chars
    FROM raw_posts GROUP BY arrival_batch"""


def batch_text_segments(
    spark: SparkSession, data_dir: str, segment_chars: int = 65_536
) -> DataFrame:
    """Split each arrival batch's concatenated text into numbered segments, for batches too large for one value."""
    return batch_text.build_text_segments(
        RAW_POSTS.load(spark, data_dir), "arrival_batch", segment_chars
    )


BATCH_TEXT_SEGMENTS_SQL = """
    SELECT arrival_batch, segment, count(*) AS posts,
        string_agg(body, ' ' ORDER BY created_utc NULLS FIRST, row_id) AS post_text
    FROM (
        SELECT *, coalesce(text, '') AS body,
            (sum(length(body) + 1) OVER (PARTITION BY arrival_batch ORDER BY created_utc NULLS FIRST, row_id)
                - length(body) - 1)::BIGINT // 65536 AS segment
        FROM raw_posts)
    GROUP BY arrival_batch, segment"""
