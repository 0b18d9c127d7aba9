"""Query plans for stock tickers: the fixed tracked set and user watchlists of any size."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.operators import tickers, watchlist
from tickertalk.operators.posts import with_post_day, with_post_hour
from tickertalk.plans import sql
from tickertalk.plans.inputs import load_repartitioned_posts
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import RAW_POSTS, SUBMISSIONS, WATCH_TERMS
from tickertalk.streaming.feed import WatchlistAlerts
from tickertalk.streaming.mentions import SlidingTickerCounts, TickerSessions


def ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mention count across all posts."""
    return tickers.rank_tickers(RAW_POSTS.load(spark, data_dir))


TICKER_COUNTS_SQL = f"""
    SELECT stock, count(*) AS mentions, count(DISTINCT row_id) AS posts,
        row_number() OVER (ORDER BY count(*) DESC, stock)::INT AS place
    FROM {sql.unnest_stocks("raw_posts")} GROUP BY stock"""


def daily_top_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned ticker per community and day."""
    return tickers.top_ticker_per_group(
        with_post_day(RAW_POSTS.load(spark, data_dir)), ["community", "post_day"]
    )


DAILY_TOP_TICKER_SQL = f"""
    SELECT community, post_day, first(stock ORDER BY n DESC, stock) AS top_stock, max(n) AS top_mentions,
        sum(n)::BIGINT AS all_mentions
    FROM (
        SELECT community, post_day, stock, count(*) AS n FROM {sql.unnest_stocks(sql.DATED_POSTS)} GROUP BY ALL
        UNION ALL SELECT community, post_day, 'No data', 0 FROM {sql.DATED_POSTS})
    GROUP BY community, post_day"""


def ticker_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's hourly mentions with its previous 24 hours and flag spikes."""
    return tickers.hourly_trend(with_post_hour(RAW_POSTS.load(spark, data_dir)))


TICKER_HOURLY_TREND_SQL = f"""
    WITH hours AS (SELECT stock, hour_start, count(*) AS mentions FROM {sql.unnest_stocks(sql.HOURLY_POSTS)} GROUP BY ALL)
    SELECT *, mentions >= 5 AND mentions > 3 * prior_mentions / 24 AS is_spike FROM (
        SELECT *, mentions / sum(mentions) OVER (PARTITION BY hour_start) AS share,
            (SELECT coalesce(sum(p.mentions), 0)::BIGINT FROM hours p
             WHERE p.stock = h.stock AND h.hour_start::HUGEINT - p.hour_start BETWEEN 1 AND 86400) AS prior_mentions
        FROM hours h)"""


def title_body_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare title and body mentions per ticker to show how many posts a body-only search misses."""
    return tickers.compare_title_and_body_mentions(RAW_POSTS.load(spark, data_dir))


TITLE_BODY_TICKERS_SQL = f"""
    WITH titles AS (SELECT row_id, stock, count(*) AS t FROM {sql.unnest_stocks("raw_posts", "title")} GROUP BY ALL),
    bodies AS (SELECT row_id, stock, count(*) AS b FROM {sql.unnest_stocks("raw_posts")} GROUP BY ALL)
    SELECT stock, count(t) FILTER (b IS NULL) AS title_only, count(b) FILTER (t IS NULL) AS body_only,
        count(t + b) AS title_and_body,
        coalesce(sum(t), 0)::BIGINT AS title_mentions, coalesce(sum(b), 0)::BIGINT AS body_mentions
    FROM (SELECT unnest({sql.TICKER_LIST}) AS stock)
    LEFT JOIN (SELECT * FROM titles FULL JOIN bodies USING (row_id, stock)) USING (stock) GROUP BY stock"""


def stream_sliding_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count ticker mentions in one-hour windows that slide every 15 minutes."""
    return SlidingTickerCounts(spark, scratch_path(spark, "sliding_tickers")).catch_up(
        RAW_POSTS.path(data_dir)
    )


STREAM_SLIDING_TICKER_COUNTS_SQL = f"""
    SELECT (created_utc // 900 - back) * 900 AS window_start, stock, count(*) AS mentions,
        count(DISTINCT row_id) AS posts
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {sql.unnest_stocks(sql.DATED_POSTS)}) GROUP BY ALL"""


def stream_ticker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize mentions per community and ticker with a 30-minute inactivity gap."""
    return TickerSessions(spark, scratch_path(spark, "ticker_sessions")).catch_up(
        RAW_POSTS.path(data_dir)
    )


STREAM_TICKER_SESSIONS_SQL = f"""
    WITH posts AS (
        SELECT community, stock, created_utc, row_id, count(*) AS n FROM {sql.unnest_stocks(sql.DATED_POSTS)} GROUP BY ALL),
    spaced AS (
        SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY community, stock ORDER BY created_utc) AS silence
        FROM posts),
    numbered AS (
        SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY community, stock ORDER BY created_utc) AS burst
        FROM spaced)
    SELECT community, stock, min(created_utc) AS first_utc, max(created_utc) AS last_utc, count(*) AS posts,
        sum(n)::BIGINT AS mentions
    FROM numbered GROUP BY community, stock, burst"""


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and posts for every ticker and keyword on the watchlist."""
    return watchlist.term_counts(
        load_repartitioned_posts(spark, data_dir), WATCH_TERMS.load(spark, data_dir)
    )


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of watchlist tickers that co-occur in posts, with their association strength."""
    return watchlist.co_mentions(
        load_repartitioned_posts(spark, data_dir), WATCH_TERMS.load(spark, data_dir)
    )


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a new post mentions a ticker on the watchlist."""
    job = WatchlistAlerts(
        spark, scratch_path(spark, "alerts"), WATCH_TERMS.load(spark, data_dir)
    )
    return job.catch_up(SUBMISSIONS.path(data_dir))


def unlisted_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashtags (dollar-prefixed symbols) that appear in posts but are not on the watchlist."""
    return watchlist.unlisted_cashtags(
        RAW_POSTS.load(spark, data_dir), WATCH_TERMS.load(spark, data_dir)
    )


UNLISTED_CASHTAGS_SQL = f"""
    WITH signs AS (
        SELECT * EXCLUDE (parts), unnest(parts[:-2]) AS ahead, regexp_extract(unnest(parts[2:]), '^{sql.WORD_CHAR}+') AS symbol
        FROM (SELECT row_id, community, created_utc, string_split(text, '$') AS parts FROM raw_posts))
    SELECT symbol, count(*) AS mentions, count(DISTINCT row_id) AS posts, count(DISTINCT community) AS communities,
        min(created_utc) AS first_seen_utc
    FROM signs
    WHERE regexp_full_match(symbol, '[A-Z]{{1,5}}') AND NOT regexp_matches(ahead, '{sql.WORD_CHAR}$')
        AND NOT EXISTS (SELECT 1 FROM watch_terms WHERE kind = 'ticker' AND term = symbol)
    GROUP BY symbol"""
