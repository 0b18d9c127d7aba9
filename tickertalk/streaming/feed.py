"""Streaming jobs on the submissions feed, which arrives in delivery order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickertalk.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from tickertalk.functions.wire import WIRE_POST_SCHEMA, encode_post
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertalk.operators.repeats import DELIVERY_COLUMNS, deduplicate_within_gap
from tickertalk.operators.watchlist import find_term_matches, watched_tickers
from tickertalk.sources.loads import AppendTable, LineTable, SnapshotTable
from tickertalk.sources.tables import SUBMISSIONS
from tickertalk.streaming.base import FirstArrivalJob, StreamJob, cached


class FeedExport(FirstArrivalJob):
    """Writes one community's posts to `lines` as JSON, deduplicated per connection."""

    source = SUBMISSIONS
    key = ("connection_id", "id")
    order = "delivery_id"

    def __init__(
        self, spark: SparkSession, output: str, community: str = DEFAULT_COMMUNITY
    ):
        super().__init__(spark, output)
        self.community = community
        self.table = LineTable(spark, f"{output}/lines")

    def candidates(self, stream: DataFrame) -> DataFrame:
        return filter_by_community(stream, self.community).drop(
            "community", "received_at"
        )

    def store(self, rows: DataFrame, load: int) -> None:
        super().store(rows.select(encode_post().alias("line")), load)

    def result(self) -> DataFrame:
        return self.table.read().select(
            inline(array(from_json("line", WIRE_POST_SCHEMA)))
        )


class FirstDeliveries(FirstArrivalJob):
    """Appends the first delivery of each post id to `posts`, deduplicating across connections and restarts."""

    source = SUBMISSIONS
    key = ("id",)
    order = "delivery_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "id string, delivery_id bigint, community string, title string, created_utc double, text string"
        self.table = AppendTable(spark, f"{output}/posts", schema)

    def candidates(self, stream: DataFrame) -> DataFrame:
        return stream.withColumnRenamed("selftext", "text").select(*self.table.columns)


class WatchlistAlerts(FirstArrivalJob):
    """Appends one row to `alerts` for each watchlist ticker mentioned in the first delivery of a post."""

    source = SUBMISSIONS
    key = ("id",)
    order = "delivery_id"

    def __init__(self, spark: SparkSession, output: str, watch_terms: DataFrame):
        super().__init__(spark, output)
        self.tickers = watched_tickers(watch_terms)
        schema = "id string, stock string, community string, received_at timestamp, mentions bigint"
        self.table = AppendTable(spark, f"{output}/alerts", schema)

    def candidates(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "id", "delivery_id", "community", "received_at", "selftext AS text"
        )

    def store(self, rows: DataFrame, load: int) -> None:
        with cached(rows):
            matches = find_term_matches(rows, self.tickers, "id").withColumnRenamed(
                "needle", "stock"
            )
            alerts = matches.groupBy("id", "stock", "community", "received_at").agg(
                F.sum("mentions").alias("mentions")
            )
            self.table.commit(alerts, load)


class ExpiringDedup(StreamJob):
    """Appends a delivery to `passed` unless its id was emitted within the last `ttl_seconds`.

    The `seen` state table holds only ids that have not expired as of the latest `received_at`. If a micro-batch
    contains earlier timestamps (e.g. from a delivery logged twice), the state is rebuilt from `passed`.
    """

    source = SUBMISSIONS

    def __init__(
        self, spark: SparkSession, output: str, ttl_seconds: int = SECONDS_PER_HOUR
    ):
        super().__init__(spark, output)
        self.memory_seconds = ttl_seconds
        schema = (
            "delivery_id bigint, id string, connection_id bigint, received_at timestamp"
        )
        self.table = AppendTable(spark, f"{output}/passed", schema)
        self.seen = SnapshotTable(
            spark, f"{output}/seen", "id string, blocked_until bigint, clock bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*DELIVERY_COLUMNS)

    def store(self, rows: DataFrame, load: int) -> None:
        min_micros, max_micros = rows.selectExpr(
            "unix_micros(min(received_at))", "unix_micros(max(received_at))"
        ).first()
        if min_micros is None:
            return
        state = self.seen.read(before=load)
        state_row = state.first()
        high_watermark = state_row.clock if state_row else min_micros
        state = state.drop("clock")
        if min_micros < high_watermark:
            lookback_start = timestamp_micros(
                lit(min_micros - self.memory_seconds * MICROS_PER_SECOND)
            )
            state = self._blocks(
                self.table.read(before=load).filter(
                    col("received_at") >= lookback_start
                )
            )
        if state_row:
            rows = lookup_join(rows.distinct(), state, ["id"], "delivery_id", "left")
            rows = rows.filter(
                "blocked_until IS NULL OR unix_micros(received_at) > blocked_until"
            )
        self.table.commit(deduplicate_within_gap(rows, self.memory_seconds), load)

        updated_state = state.union(self._blocks(self.table.read_loads([load])))
        updated_state = updated_state.withColumn(
            "clock", lit(max(high_watermark, max_micros)).cast("long")
        )
        self.seen.commit(updated_state.filter("blocked_until >= clock"), load)

    def _blocks(self, emitted_deliveries: DataFrame) -> DataFrame:
        """Return each id's TTL expiry in epoch microseconds, based on its latest emitted delivery."""
        expiry_micros = (
            unix_micros(F.max("received_at")) + self.memory_seconds * MICROS_PER_SECOND
        )
        return emitted_deliveries.groupBy("id").agg(
            expiry_micros.alias("blocked_until")
        )
