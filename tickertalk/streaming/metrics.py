"""Streaming jobs that compute the core metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    greatest,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    hour_start,
)
from tickertalk.jobs.metrics import UpsertedMetrics
from tickertalk.operators.metrics import (
    REACTION_COLUMNS,
    merge_item_counts,
    compute_kpis,
    metrics_schema,
    search,
    summarize_item_counts,
    count_items,
)
from tickertalk.operators.posts import (
    DEFAULT_COMMUNITY,
    feed_to_raw_posts,
    filter_by_community,
)
from tickertalk.sources.loads import AppendTable, SnapshotTable
from tickertalk.sources.scratch import materialize
from tickertalk.sources.tables import (
    RAW_POSTS,
    SUBMISSIONS,
    single_row_df,
    repartition_if_small,
)
from tickertalk.streaming.base import FirstArrivalJob, StreamJob, cached


class BatchMetrics(StreamJob):
    """Maintains one row per arrival batch in `metrics`, exact even if a batch spans multiple micro-batches."""

    source = RAW_POSTS

    def __init__(
        self, spark: SparkSession, output: str, tracked: Tracked = DEFAULT_TRACKED_TERMS
    ):
        super().__init__(spark, output)
        self.metrics = UpsertedMetrics(spark, output, "arrival_batch", tracked)
        self.table = self.metrics.table

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("row_id", "arrival_batch", "text")

    def store(self, rows: DataFrame, load: int) -> None:
        self.metrics.add(repartition_if_small(rows, "row_id"), load)

    def result(self) -> DataFrame:
        return self.metrics.read().drop("tickers")


class WindowMetrics(StreamJob):
    """Appends each hourly window's final metrics to `hours` once, after the window and its grace period end.

    Windows close based on the latest `stored_at` rather than an event-time watermark, so a future-dated post
    cannot close them early. Posts stored after their window has closed, and posts with no event time, go to
    `set_aside`. Counts for open windows are persisted between micro-batches.
    """

    source = RAW_POSTS

    # Load id reserved for `finish`; it never collides with a micro-batch id.
    FINAL_LOAD = 2**62

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grace_seconds: int = 600,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        super().__init__(spark, output)
        self.open_seconds = SECONDS_PER_HOUR + grace_seconds
        self.tracked = tracked
        self.table = AppendTable(
            spark, f"{output}/hours", f"hour_start bigint, {metrics_schema(tracked)}"
        )
        self.set_aside = AppendTable(
            spark, f"{output}/set_aside", f"{RAW_POSTS.schema}, reason string"
        )
        self.open_tallies = SnapshotTable(
            spark, f"{output}/open_tallies", "hour_start bigint, item string, n bigint"
        )
        self.clock = SnapshotTable(spark, f"{output}/clock", "open_from bigint")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        if self.table.has(self.FINAL_LOAD):
            raise RuntimeError(f"the stream of {self.output} has been finished")
        return super().start(stream, interval)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Add `hour_start` and the `open_from` cutoff: windows starting before it had closed when the post was stored."""
        cutoff = floor_div(unix_micros("stored_at") - 1, MICROS_PER_SECOND) + (
            1 - self.open_seconds
        )
        return stream.withColumns(
            {"hour_start": hour_start("created_utc"), "open_from": cutoff}
        )

    def store(self, rows: DataFrame, load: int) -> None:
        previous_cutoff = (
            self.clock.read(before=load).first().open_from if load else None
        )
        rows = repartition_if_small(rows, "row_id").withColumn(
            "open_from", greatest("open_from", lit(previous_cutoff))
        )
        with cached(self._judge(rows), eager=False) as classified:
            # Fetching the top row avoids the shuffle that a max aggregation would need.
            latest_row = (
                classified.select("open_from")
                .orderBy(desc_nulls_last("open_from"))
                .first()
            )
            cutoff = previous_cutoff if latest_row is None else latest_row.open_from
            self.set_aside.commit(classified.filter("reason IS NOT NULL"), load)
            counts = count_items(
                classified.filter("reason IS NULL"),
                ["hour_start"],
                self.tracked,
                searched=True,
            )
            counts = materialize(
                merge_item_counts(
                    counts.union(self.open_tallies.read(before=load)), ["hour_start"]
                )
            )

        is_open = col("hour_start") >= lit(cutoff)
        self.table.commit(
            summarize_item_counts(
                counts.filter(~is_open), ["hour_start"], self.tracked
            ),
            load,
        )
        self.open_tallies.commit(counts.filter(is_open), load)
        self.clock.commit(
            single_row_df(self.spark, lit(cutoff).cast("long").alias("open_from")), load
        )

    def finish(self) -> DataFrame:
        """Mark the stream as finished, close the remaining windows, and return the metrics for all windows."""
        self.table.commit(
            summarize_item_counts(
                self.open_tallies.read(), ["hour_start"], self.tracked
            ),
            self.FINAL_LOAD,
        )
        return self.result()

    def _judge(self, rows: DataFrame) -> DataFrame:
        """Tag late and undated posts with a rejection `reason`, and extract the items to count from valid posts.

        Rejected posts keep their raw columns; for valid posts, those columns are set to null.
        """
        reason = expr(
            "CASE WHEN hour_start IS NULL THEN 'undated' WHEN hour_start < open_from THEN 'late' END"
        )
        is_valid = isnull("reason")
        extracted = search(
            rows.withColumn("reason", reason), self.tracked, when(is_valid, col("text"))
        )
        return extracted.withColumns(
            {name: when(~is_valid, col(name)) for name in RAW_POSTS.columns}
        )


class LiveApplication(FirstArrivalJob):
    """Runs the full pipeline as one stream, updating `raw_posts`, `metrics` and `headline` from deduplicated posts."""

    source = SUBMISSIONS
    key = ("id",)
    order = "delivery_id"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        community: str = DEFAULT_COMMUNITY,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        super().__init__(spark, output)
        self.community = community
        self.tracked = tracked
        self.raw = AppendTable(spark, f"{output}/raw_posts", RAW_POSTS.schema)
        self.metrics = UpsertedMetrics(spark, output, "arrival_batch", tracked)
        kpi_fields = ", ".join(
            f"{name} bigint"
            for name in ("posts", "batches", *REACTION_COLUMNS, "total_reactions")
        )
        self.table = SnapshotTable(
            spark, f"{output}/headline", f"{kpi_fields}, top_stock string"
        )

    def candidates(self, stream: DataFrame) -> DataFrame:
        return filter_by_community(stream, self.community)

    def store(self, rows: DataFrame, load: int) -> None:
        with cached(feed_to_raw_posts(rows)) as posts:
            self.add_posts(posts, load)
        self.table.commit(compute_kpis(self.metrics.read(), self.tracked), load)

    def add_posts(self, posts: DataFrame, load: int) -> None:
        """Append a micro-batch's new posts to `raw_posts` and update `metrics`."""
        self.raw.commit(posts, load)
        self.metrics.add(posts, load)
