"""Ingestion from the feed to the raw table: export, deduplication, line assembly and parsing."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs.ingest import CaptureBackfill, quarantine_lines
from tickertalk.jobs.models import SeenIds
from tickertalk.operators.posts import DEFAULT_COMMUNITY
from tickertalk.operators.repeats import audit_connections
from tickertalk.plans import sql
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import (
    RAW_POSTS,
    SUBMISSIONS,
    WIRE_CHUNKS,
    WIRE_LINES,
    repartition_if_small,
)
from tickertalk.streaming.feed import ExpiringDedup, FeedExport, FirstDeliveries
from tickertalk.streaming.wire import Ingest, LineAssembly, TextIngest


def feed_export(
    spark: SparkSession, data_dir: str, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Export one community's feed as JSON lines, deduplicated per connection, and return the parsed output."""
    return FeedExport(spark, scratch_path(spark, "feed_export"), community).catch_up(
        SUBMISSIONS.path(data_dir)
    )


FEED_EXPORT_SQL = f"""
    SELECT title, CASE WHEN isfinite(created_utc) THEN created_utc END AS created_utc, selftext AS text
    FROM {sql.first_deliveries("connection_id, id", "community = 'wallstreetbets'")}"""


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by post ID across reconnects and restarts, keeping the first delivery."""
    return FirstDeliveries(spark, scratch_path(spark, "first_deliveries")).catch_up(
        SUBMISSIONS.path(data_dir)
    )


STREAM_DEDUP_POSTS_SQL = f"""
    SELECT id, delivery_id, community, title, created_utc, selftext AS text FROM {sql.first_deliveries("id")}"""


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries by post ID, using a one-hour TTL to keep the state small."""
    return ExpiringDedup(spark, scratch_path(spark, "expiring_dedup")).catch_up(
        SUBMISSIONS.path(data_dir)
    )


STREAM_DEDUP_EXPIRING_SQL = """
    WITH RECURSIVE deliveries AS (SELECT DISTINCT delivery_id, id, connection_id, received_at FROM submissions),
    passed AS (
        (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id) = 1)
        UNION ALL
        (SELECT d.* FROM deliveries d JOIN passed p
             ON d.id = p.id AND epoch_us(d.received_at) > epoch_us(p.received_at) + 3600000000
         QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.received_at, d.delivery_id) = 1))
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM passed"""


def connection_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connection's new posts, same-connection duplicates (`echoes`) and cross-connection replays."""
    return audit_connections(SUBMISSIONS.load(spark, data_dir))


CONNECTION_REPEAT_AUDIT_SQL = """
    SELECT connection_id, count(*) AS deliveries,
        count(*) FILTER (overall = 1) AS new_posts,
        count(*) FILTER (here > 1) AS echoes,
        count(*) FILTER (here = 1 AND overall > 1) AS replays,
        make_timestamp(epoch_us(min(received_at))) AS first_received,
        make_timestamp(epoch_us(max(received_at))) AS last_received
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_id) AS overall,
            row_number() OVER (PARTITION BY id, connection_id ORDER BY delivery_id) AS here
        FROM (SELECT DISTINCT delivery_id, id, connection_id, received_at FROM submissions))
    GROUP BY connection_id"""


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's post IDs against a persisted Bloom filter of all stored IDs."""
    seen_ids = SeenIds(spark, scratch_path(spark, "seen_ids"))
    seen_ids.rebuild(RAW_POSTS.load(spark, data_dir))
    return seen_ids.check(SUBMISSIONS.load(spark, data_dir))


def stream_line_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble streamed chunks into complete lines, buffering each connection's trailing partial line."""
    return LineAssembly(spark, scratch_path(spark, "line_assembly")).catch_up(
        WIRE_CHUNKS.path(data_dir)
    )


STREAM_LINE_ASSEMBLY_SQL = f"""
    SELECT * FROM (
        SELECT connection_id, generate_subscripts(finished, 1) AS line_no, unnest(finished) AS line
        FROM (
            SELECT connection_id, string_split(string_agg(payload, '' ORDER BY chunk_id), chr(10))[:-2] AS finished
            FROM (SELECT DISTINCT * FROM wire_chunks) GROUP BY connection_id))
    WHERE {sql.has_text("line")}"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of JSON lines into the raw table, quarantining invalid lines."""
    return Ingest(spark, scratch_path(spark, "ingest")).catch_up(
        WIRE_LINES.path(data_dir)
    )


def stream_feed_to_raw(
    spark: SparkSession, data_dir: str, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Stream the feed to JSON lines files, then ingest those files into the raw table."""
    export_job = FeedExport(spark, scratch_path(spark, "feed_export"), community)
    export_job.catch_up(SUBMISSIONS.path(data_dir))
    return (
        TextIngest(spark, scratch_path(spark, "ingest"))
        .catch_up(export_job.table.path)
        .drop("line_id")
    )


STREAM_FEED_TO_RAW_SQL = f"""
    SELECT title, {sql.EPOCH_SECONDS} AS created_utc, text, {sql.CREATED_DATE} AS created_date FROM ({FEED_EXPORT_SQL})"""


def capture_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble lines from captured chunks, parse them, and append the posts to the raw table."""
    return CaptureBackfill(spark, scratch_path(spark, "backfill")).run(
        WIRE_CHUNKS.load(spark, data_dir)
    )


def wire_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine received lines that cannot be parsed into a valid post, with the rejection reason."""
    return quarantine_lines(
        repartition_if_small(WIRE_LINES.load(spark, data_dir), "line_id"),
        scratch_path(spark, "quarantine"),
    )
