"""Entity queries: mention counts and graph analysis for users, communities and URLs."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.jobs.models import DailySketches
from tickertalk.operators import entities, networks, sketches
from tickertalk.operators.posts import DEFAULT_COMMUNITY, with_post_day
from tickertalk.plans import sql
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import RAW_POSTS
from tickertalk.streaming.mentions import DistinctEntityEstimates, FirstSeenEntities

_ENTITIES = sql.unnest_entities("raw_posts")


def explode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per user, community or URL occurrence."""
    entities_df = entities.posexplode_entities(
        RAW_POSTS.load(spark, data_dir), ["row_id", "created_utc"]
    )
    return entities_df.select("row_id", "kind", "pos", "entity", "created_utc")


EXPLODE_ENTITIES_SQL = f"SELECT row_id, kind, pos, entity, created_utc FROM {_ENTITIES}"


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact all-time distinct entity counts alongside the dashboard's summed per-batch counts."""
    return entities.distinct_totals(RAW_POSTS.load(spark, data_dir))


DISTINCT_ENTITIES_SQL = f"""
    SELECT kind, count(entity) AS occurrences, count(DISTINCT entity) AS distinct_total,
        count(DISTINCT arrival_batch || ' ' || entity) AS batch_sum
    FROM (SELECT unnest(['user', 'community', 'url']) AS kind) LEFT JOIN {_ENTITIES} USING (kind) GROUP BY kind"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 entities of each kind (user, community, URL) by post count."""
    return entities.most_mentioned(RAW_POSTS.load(spark, data_dir))


TOP_ENTITIES_SQL = f"""
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY posts DESC, mentions DESC, entity)::INT AS place,
        entity, posts, mentions
    FROM (SELECT kind, entity, count(DISTINCT row_id) AS posts, count(*) AS mentions FROM {_ENTITIES} GROUP BY ALL)
    QUALIFY place <= 100"""


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links and distinct URLs, posts and communities per URL host."""
    return entities.host_counts(RAW_POSTS.load(spark, data_dir))


URL_HOST_COUNTS_SQL = f"""
    SELECT rtrim(lower(regexp_extract(entity, '://([A-Za-z0-9.-]*)', 1)), '.') AS host, count(*) AS links,
        count(DISTINCT entity) AS distinct_urls, count(DISTINCT row_id) AS posts,
        count(DISTINCT community) AS communities
    FROM {_ENTITIES} WHERE kind = 'url' AND host <> '' GROUP BY host"""


def cumulative_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's count of new entities and the exact cumulative distinct count."""
    return entities.cumulative_distinct_counts(
        with_post_day(RAW_POSTS.load(spark, data_dir))
    )


CUMULATIVE_DISTINCT_ENTITIES_SQL = f"""
    WITH seen AS (SELECT DISTINCT kind, post_day, entity FROM {sql.unnest_entities(sql.DATED_POSTS)}),
    firsts AS (SELECT kind, min(post_day) AS first_day FROM seen GROUP BY kind, entity)
    SELECT kind, post_day, count(*) AS day_distinct,
        (SELECT count(*) FROM firsts f WHERE f.kind = s.kind AND first_day = post_day) AS day_new,
        (SELECT count(*) FROM firsts f WHERE f.kind = s.kind AND first_day <= post_day) AS total_distinct
    FROM seen s GROUP BY kind, post_day"""


def stream_first_seen_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user, community and URL once, on its first occurrence in the stream."""
    return FirstSeenEntities(spark, scratch_path(spark, "first_seen")).catch_up(
        RAW_POSTS.path(data_dir)
    )


STREAM_FIRST_SEEN_ENTITIES_SQL = f"""
    SELECT kind, entity, min(row_id) AS row_id, make_timestamp(epoch_us(arg_min(stored_at, row_id))) AS stored_at
    FROM {_ENTITIES} GROUP BY kind, entity"""


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct entity counts without shuffling the entities themselves."""
    return sketches.estimate_distinct_counts(
        sketches.build_entity_sketches(
            with_post_day(RAW_POSTS.load(spark, data_dir)), ["post_day"]
        )
    )


def approx_rolling_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day distinct entity counts from compact, persisted daily sketches."""
    daily_sketches = DailySketches(spark, scratch_path(spark, "daily_sketches"))
    daily_sketches.add(RAW_POSTS.load(spark, data_dir))
    return daily_sketches.rolling(days=7)


def stream_approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate all-time distinct entity counts over the stream in bounded memory."""
    return DistinctEntityEstimates(spark, scratch_path(spark, "estimates")).catch_up(
        RAW_POSTS.path(data_dir)
    )


def community_reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directed reference edges between communities with mention counts, flagging mutual edges."""
    return networks.flag_mutual_edges(RAW_POSTS.load(spark, data_dir))


COMMUNITY_REFERENCE_EDGES_SQL = f"""
    WITH edges AS (
        SELECT {sql.lower("community")} AS from_community, {sql.lower("entity")} AS to_community,
            count(*) AS mentions, count(DISTINCT row_id) AS posts
        FROM {_ENTITIES} WHERE kind = 'community' AND community IS NOT NULL AND from_community <> to_community
        GROUP BY ALL)
    SELECT *, EXISTS (
        FROM edges r WHERE r.from_community = e.to_community AND r.to_community = e.from_community) AS mutual
    FROM edges e"""


def community_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score communities by PageRank over the community reference graph."""
    return networks.community_page_rank(RAW_POSTS.load(spark, data_dir))


def community_reach(
    spark: SparkSession, data_dir: str, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Find the communities reachable from `community`, as candidates to follow next."""
    return networks.find_reachable_communities(
        RAW_POSTS.load(spark, data_dir), community
    )


def user_comention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user co-mention graph."""
    return networks.find_user_components(RAW_POSTS.load(spark, data_dir))
