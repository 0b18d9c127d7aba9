"""Raw table queries: merges, deduplication, incremental reads and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs.raw_table import RawMerge, deduplicate_raw_table
from tickertalk.operators import high_water, quality
from tickertalk.plans import sql
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import RAW_POSTS, SUBMISSIONS


def raw_merge_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the raw table, inserting only posts that are not stored yet."""
    target = RawMerge(spark, scratch_path(spark, "merged_posts"))
    target.seed(RAW_POSTS.load(spark, data_dir))
    return target.merge(SUBMISSIONS.load(spark, data_dir)).drop(
        "arrival_batch", "stored_at"
    )


RAW_MERGE_NEW_POSTS_SQL = f"""
    SELECT row_id, post_id, community, title, created_utc, text, created_date FROM raw_posts
    UNION ALL
    SELECT NULL, id, community, title, {sql.EPOCH_SECONDS}, selftext, {sql.CREATED_DATE}
    FROM {sql.first_deliveries("id")} WHERE NOT EXISTS (SELECT 1 FROM raw_posts WHERE post_id = id)"""


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw table without the duplicate posts caused by reconnects."""
    deduplicated_df = deduplicate_raw_table(
        spark, RAW_POSTS.path(data_dir), scratch_path(spark, "kept_posts")
    )
    return deduplicated_df.select(
        "row_id", "post_id", "community", "title", "created_utc", "text", "copies"
    )


DEDUP_POSTS_SQL = """
    SELECT row_id, post_id, community, title, created_utc, text,
        CASE WHEN post_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY post_id) END AS copies
    FROM raw_posts QUALIFY post_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY post_id)"""


def posts_since(
    spark: SparkSession, data_dir: str, mark: str = "2025-03-20 12:00:00"
) -> DataFrame:
    """Read only the posts that are newer than a saved high-water mark."""
    posts_df = high_water.filter_after_mark(
        RAW_POSTS.load(spark, data_dir, missing_ok=True), mark
    )
    return posts_df.select("row_id", "title", "created_utc", "text", "created_date")


POSTS_SINCE_SQL = """
    SELECT row_id, title, created_utc, text, created_date FROM raw_posts WHERE created_date > '2025-03-20 12:00:00'"""


def batch_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's total and accepted post counts, with the high-water mark before and after it."""
    return high_water.summarize_polls(RAW_POSTS.load(spark, data_dir))


BATCH_HIGH_WATER_SQL = f"""
    SELECT arrival_batch, count(*) AS posts, count(*) FILTER (created_date > mark) AS accepted,
        mark AS mark_before, greatest(mark, max(created_date)) AS mark_after
    FROM {sql.POSTS_WITH_HIGH_WATER_MARK} GROUP BY arrival_batch, mark"""


def incremental_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that pass the high-water mark filter, with the updated mark after their poll."""
    accepted_df = high_water.accepted_posts(RAW_POSTS.load(spark, data_dir))
    return accepted_df.select(
        "row_id", "arrival_batch", "post_id", "created_date", "high_water"
    )


INCREMENTAL_POSTS_SQL = f"""
    SELECT row_id, arrival_batch, post_id, created_date,
        max(created_date) OVER (PARTITION BY arrival_batch) AS high_water
    FROM {sql.POSTS_WITH_HIGH_WATER_MARK} WHERE created_date > mark"""


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts the high-water mark filter skips: late, in the same second as the mark, or undated."""
    missed_df = high_water.missed_posts(RAW_POSTS.load(spark, data_dir))
    return missed_df.select(
        "row_id", "arrival_batch", "post_id", "created_date", "mark", "reason"
    )


LATE_POSTS_SQL = f"""
    SELECT row_id, arrival_batch, post_id, created_date, mark,
        CASE WHEN created_date < mark THEN 'late' WHEN created_date = mark THEN 'same_second'
             ELSE 'undated' END AS reason
    FROM {sql.POSTS_WITH_HIGH_WATER_MARK} WHERE (created_date > mark) IS NOT TRUE"""


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per ingestion day that would break, inflate or be omitted from the metrics."""
    return quality.count_daily_defects(RAW_POSTS.load(spark, data_dir))


RAW_QUALITY_REPORT_SQL = f"""
    SELECT {sql.STORED_DAY} AS stored_day, count(*) AS posts,
        count(*) FILTER (post_id IS NULL) AS missing_id,
        count(*) FILTER (created_date IS NULL) AS missing_date,
        count(*) FILTER (text IS NULL) AS null_text,
        count(text) FILTER (NOT {sql.has_text("text")}) AS blank_text,
        count(*) FILTER (created_date <> {sql.CREATED_DATE}) AS date_mismatch,
        count(post_id) FILTER (copy > 1) AS repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY row_id) AS copy FROM raw_posts)
    GROUP BY ALL"""


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than an hour and count the posts created during each gap but stored later."""
    return quality.find_outages(RAW_POSTS.load(spark, data_dir))


INGEST_GAPS_SQL = """
    SELECT make_timestamp(earlier) AS gap_start, make_timestamp(later) AS gap_end,
        (later - earlier) // 1000000 AS gap_seconds,
        (SELECT count(*) FROM raw_posts
         WHERE created_utc::HUGEINT * 1000000 BETWEEN earlier + 1 AND later - 1) AS posts_created
    FROM (SELECT epoch_us(stored_at) AS later, lag(later) OVER (ORDER BY later) AS earlier FROM raw_posts)
    WHERE later - earlier > 3600000000"""


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion lag quantiles, for tuning the allowed lateness."""
    return quality.ingestion_lag_quantiles(RAW_POSTS.load(spark, data_dir))
