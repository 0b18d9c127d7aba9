"""Dashboard queries, computed from the metrics history or end to end from the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs.application import Application
from tickertalk.jobs.dashboard import Dashboard
from tickertalk.jobs.metrics import PolledMetrics
from tickertalk.operators import batch_text, dashboard, quality
from tickertalk.operators.posts import DEFAULT_COMMUNITY
from tickertalk.plans import sql
from tickertalk.plans.inputs import load_metrics_history
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import (
    RAW_POSTS,
    STOP_WORDS,
    STORED_METRICS,
    SUBMISSIONS,
    repartition_if_small,
)
from tickertalk.streaming.dashboard import LiveSummary
from tickertalk.streaming.live import LiveDashboard
from tickertalk.streaming.metrics import LiveApplication

_TICKERS = sql.tickers("post_text")
_WEIGHT = f"greatest(len({_TICKERS}), 1)"


def _panels_sql(
    weight: str,
    metrics: str = "stored_metrics",
    sentiment: str = sql.sentiment("post_text"),
) -> str:
    return f"""
        WITH weighed AS (SELECT *, {weight} AS weight FROM {metrics}),
        kpi AS (
            SELECT label, sum(coalesce(n, 0) * weight) AS n
            FROM weighed UNPIVOT INCLUDE NULLS (n FOR label IN (mentioned_users, referenced_posts, urls_shared))
            GROUP BY label),
        stock AS (SELECT stock AS label, count(*) AS n FROM {sql.unnest_stocks("weighed", "post_text")} GROUP BY stock)
        SELECT panel, label, n::BIGINT AS n FROM (
            SELECT 'kpi' AS panel, * FROM kpi
            UNION ALL SELECT 'kpi', 'total_reactions', sum(n) FROM kpi
            UNION ALL SELECT 'stock', * FROM stock
            UNION ALL (SELECT 'top_stock', * FROM (FROM stock UNION ALL SELECT 'No data', 0)
                       ORDER BY n DESC, label LIMIT 1)
            UNION ALL (SELECT 'word', term, sum(weight) AS n FROM {sql.terms("weighed", "post_text")}
                       GROUP BY term ORDER BY n DESC, term LIMIT 10)
            UNION ALL SELECT 'sentiment', {sentiment}, sum(weight) FROM weighed GROUP BY ALL)
        WHERE EXISTS (FROM weighed)"""


def _batch_panels_sql(posts: str, batch_key: str) -> str:
    batch_metrics_sql = f"""(
        SELECT {sql.METRICS}, string_agg(coalesce(text, ''), ' ') AS post_text, sum({sql.digest("text")}) AS digest
        FROM {posts} GROUP BY {batch_key})"""
    return _panels_sql(
        _WEIGHT, batch_metrics_sql, f"{sql.SENTIMENTS}[(digest % 3)::INT + 1]"
    )


def _headline_sql(posts: str, weight: str, columns: str) -> str:
    return f"""
        WITH kept AS {posts},
        batches AS (SELECT {sql.METRICS}, {weight} AS weight FROM kept GROUP BY batch),
        totals AS (
            SELECT sum(posts)::BIGINT AS posts, count(*) AS batches,
                sum(mentioned_users * weight)::BIGINT AS mentioned_users,
                sum(referenced_posts * weight)::BIGINT AS referenced_posts,
                sum(urls_shared * weight)::BIGINT AS urls_shared
            FROM batches)
        SELECT {columns}, mentioned_users + referenced_posts + urls_shared AS total_reactions,
            coalesce((SELECT stock FROM {sql.unnest_stocks("kept")} GROUP BY stock ORDER BY count(*) DESC, stock LIMIT 1),
                'No data') AS top_stock
        FROM totals WHERE batches > 0"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mention-weighted panels and word cloud from the metrics history, and return the panels."""
    metrics_df = repartition_if_small(
        load_metrics_history(spark, data_dir), "metric_id"
    )
    return Dashboard(spark, scratch_path(spark, "dashboard")).refresh(
        metrics_df, STOP_WORDS.load(spark, data_dir)
    )


DASHBOARD_REFRESH_SQL = _panels_sql(_WEIGHT)


def raw_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load metrics from the raw table and publish all panels from the stored metrics and text."""
    output_dir = scratch_path(spark, "polled_dashboard")
    metrics_job = PolledMetrics(spark, output_dir)
    metrics_job.poll(RAW_POSTS.path(data_dir))
    return Dashboard(spark, output_dir).refresh_polled(
        metrics_job, STOP_WORDS.load(spark, data_dir)
    )


RAW_TO_DASHBOARD_SQL = _batch_panels_sql(
    f"(FROM {sql.POSTS_WITH_HIGH_WATER_MARK} WHERE created_date > mark)",
    "arrival_batch",
)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all mention-weighted panels and the word cloud from the feed in a single restartable stream."""
    job = LiveDashboard(
        spark, scratch_path(spark, "live_dashboard"), STOP_WORDS.load(spark, data_dir)
    )
    return job.catch_up(SUBMISSIONS.path(data_dir))


LIVE_DASHBOARD_SQL = _batch_panels_sql(
    f"""(SELECT *, selftext AS text FROM {sql.first_deliveries("id", "community = 'wallstreetbets'")})""",
    "floor(epoch(received_at) / 3600)",
)


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the unweighted all-time panels as metrics rows arrive."""
    job = LiveSummary(
        spark, scratch_path(spark, "live_summary"), STOP_WORDS.load(spark, data_dir)
    )
    return job.catch_up(STORED_METRICS.path(data_dir))


LIVE_SUMMARY_SQL = _panels_sql("1")


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Run the end-to-end pipeline: feed, JSON lines, raw table, metrics table and weighted KPIs."""
    return Application(spark, scratch_path(spark, "application"), community).run(
        SUBMISSIONS.load(spark, data_dir)
    )


FEED_TO_DASHBOARD_SQL = _headline_sql(
    f"""(
        SELECT floor(epoch(received_at) / 3600) AS batch, {sql.EPOCH_SECONDS} AS second, selftext AS text
        FROM {sql.first_deliveries("connection_id, id", "community = 'wallstreetbets'")}
        QUALIFY second > greatest(1577836800,
            max(second) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))""",
    f"greatest(sum(len({sql.tickers('text')})), 1)",
    "* EXCLUDE (batches)",
)


def stream_feed_to_dashboard(
    spark: SparkSession, data_dir: str, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Run the end-to-end streaming pipeline, counting each post exactly once, including late arrivals."""
    job = LiveApplication(spark, scratch_path(spark, "live_application"), community)
    return job.catch_up(SUBMISSIONS.path(data_dir))


STREAM_FEED_TO_DASHBOARD_SQL = _headline_sql(
    f"""(
        SELECT floor(epoch(received_at) / 3600) AS batch, selftext AS text
        FROM {sql.first_deliveries("id", "community = 'wallstreetbets'")})""",
    "1",
    "*",
)


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted and mention-weighted KPI totals to show how much the weighting inflates them."""
    return dashboard.totals(load_metrics_history(spark, data_dir))


KPI_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT *, mentioned_users + referenced_posts + urls_shared AS total_reactions FROM (
        SELECT '{weighting}' AS weighting, coalesce(sum(weight), 0)::BIGINT AS metric_rows,
            coalesce(sum(COLUMNS(* EXCLUDE (metric_id, post_text, weight)) * weight), 0)::BIGINT
        FROM (SELECT *, {weight} AS weight FROM stored_metrics))"""
    for weighting, weight in (("plain", "1"), ("mention_weighted", _WEIGHT))
)


def running_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted running totals and the most mentioned stock as of each metrics row."""
    return dashboard.running_totals(load_metrics_history(spark, data_dir))


RUNNING_DASHBOARD_SQL = f"""
    WITH totals AS (
        SELECT metric_id,
            (sum(coalesce(COLUMNS(['mentioned_users', 'referenced_posts', 'urls_shared']), 0))
                OVER (ORDER BY metric_id))::BIGINT
        FROM stored_metrics),
    so_far AS (
        SELECT metric_id, stock,
            sum(len([hit FOR hit IN found IF hit = stock])) OVER (PARTITION BY stock ORDER BY metric_id) AS n
        FROM (SELECT metric_id, {_TICKERS} AS found, unnest({sql.TICKER_LIST}) AS stock FROM stored_metrics))
    SELECT totals.*, mentioned_users + referenced_posts + urls_shared AS total_reactions,
        if(max(n) > 0, first(stock ORDER BY n DESC, stock), 'No data') AS top_stock, max(n)::BIGINT AS top_mentions
    FROM totals JOIN so_far USING (metric_id) GROUP BY ALL"""


def explode_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each metrics row into one row per ticker mention, with its placeholder sentiment."""
    return dashboard.explode_ticker_mentions(load_metrics_history(spark, data_dir))


EXPLODE_TICKERS_SQL = f"""
    SELECT metric_id, coalesce(pos, 0)::INT AS pos, mentioned_stocks, mentioned_users, referenced_posts, urls_shared,
        {sql.sentiment("post_text")} AS sentiment
    FROM stored_metrics LEFT JOIN (
        SELECT metric_id, generate_subscripts(found, 1) AS pos, unnest(found) AS mentioned_stocks
        FROM (SELECT metric_id, {_TICKERS} AS found FROM stored_metrics)) USING (metric_id)"""


def batch_text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each stored text and flag whether the full text has content for the word and stock panels."""
    return batch_text.get_text_previews(load_metrics_history(spark, data_dir))


BATCH_TEXT_PREVIEW_SQL = f"""
    SELECT metric_id, left(coalesce(post_text, ''), 100) AS preview, length(coalesce(post_text, '')) AS text_chars,
        {sql.has_text("post_text")} AS has_text, len({_TICKERS}) > 0 AS has_ticker
    FROM stored_metrics"""


def metrics_recount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored metrics that are null or differ from the values recomputed from the row's text."""
    return quality.find_metric_mismatches(load_metrics_history(spark, data_dir))


METRICS_RECOUNT_AUDIT_SQL = f"""
    WITH figures AS (SELECT * EXCLUDE (post_text) FROM stored_metrics),
    recounts AS (
        SELECT metric_id, {sql.ENTITY_METRICS} FROM (SELECT metric_id, post_text AS text FROM stored_metrics)
        GROUP BY metric_id)
    SELECT * FROM (FROM figures UNPIVOT INCLUDE NULLS ("stored" FOR figure IN (COLUMNS(* EXCLUDE (metric_id)))))
    JOIN (FROM recounts UNPIVOT (recounted FOR figure IN (COLUMNS(* EXCLUDE (metric_id))))) USING (metric_id, figure)
    WHERE "stored" IS DISTINCT FROM recounted"""
