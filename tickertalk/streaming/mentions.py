"""Streaming jobs on the entities and tickers mentioned in posts.

Late-arriving posts must always be counted, so none of these jobs uses a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.times import SECONDS_PER_HOUR
from tickertalk.operators.entities import explode_entity_occurrences
from tickertalk.operators.sketches import (
    build_entity_sketches,
    estimate_distinct_counts,
)
from tickertalk.operators.tickers import (
    SESSION_KEY,
    session_slots,
    sessionize,
    sliding_window_counts,
)
from tickertalk.sources.loads import AppendTable, KeyedTable
from tickertalk.sources.tables import RAW_POSTS
from tickertalk.streaming.base import StreamJob


class FirstSeenEntities(StreamJob):
    """Appends each user, community and link to `entities` when a post first mentions it.

    The state holds each entity's first mention and the timestamps of its first and latest micro-batches.
    An entity is new while those timestamps are equal, so posts only need to be read and scanned once.
    """

    source = RAW_POSTS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "kind string, entity string, row_id bigint, stored_at timestamp"
        self.table = AppendTable(spark, f"{output}/entities", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        mentions = explode_entity_occurrences(
            stream, ["row_id", "stored_at"]
        ).withColumn("batch_time", current_timestamp())
        entities = mentions.groupBy("kind", "entity").agg(
            F.min("row_id").alias("row_id"),
            expr("coalesce(min_by(stored_at, row_id), min(stored_at)) AS stored_at"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return entities.filter("is_new")


class DistinctEntityEstimates(StreamJob):
    """Maintains all-time approximate distinct entity counts in `estimates`; the state is one small sketch per kind."""

    source = RAW_POSTS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "kind string, occurrences bigint, estimate bigint"
        self.table = KeyedTable(spark, f"{output}/estimates", schema, ["kind"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return estimate_distinct_counts(build_entity_sketches(stream))


class SlidingTickerCounts(StreamJob):
    """Upserts mention counts per ticker and sliding window into `windows`."""

    source = RAW_POSTS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        width_seconds: int = SECONDS_PER_HOUR,
        slide_seconds: int = 900,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        super().__init__(spark, output)
        self.width_seconds = width_seconds
        self.slide_seconds = slide_seconds
        self.tracked = tracked
        schema = "window_start bigint, stock string, mentions bigint, posts bigint"
        self.table = KeyedTable(
            spark, f"{output}/windows", schema, ["window_start", "stock"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return sliding_window_counts(
            stream, self.width_seconds, self.slide_seconds, self.tracked
        )


class TickerSessions(StreamJob):
    """Sessionizes mentions by community and ticker.

    The stream maintains time buckets of `gap_seconds` in `slots`, and `result` merges them into sessions.
    A late post that bridges two sessions therefore upserts one stored row and needs no retractions.
    """

    source = RAW_POSTS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap_seconds: int = 1800,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.tracked = tracked
        schema = (
            "community string, stock string, slot bigint, "
            "first_utc bigint, last_utc bigint, posts bigint, mentions bigint"
        )
        self.table = KeyedTable(
            spark, f"{output}/slots", schema, [*SESSION_KEY, "slot"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return session_slots(stream, self.gap_seconds, self.tracked)

    def result(self) -> DataFrame:
        return sessionize(self.table.read(), self.gap_seconds)
