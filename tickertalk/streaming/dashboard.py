"""Streaming jobs that incrementally update dashboard panels.

Running counts for all words are kept in Spark's state store. Counts only increase, so the new top
words must come from the previous top words or the words updated in this micro-batch. The cost of
publishing a ranking is therefore bounded by the micro-batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.jobs.models import SentimentModel
from tickertalk.operators.dashboard import PANEL_SCHEMA, panel_counts, select_panels
from tickertalk.operators.posts import with_post_day
from tickertalk.operators.sentiment import daily_counts
from tickertalk.operators.terms import top_n_terms, token_counts, remove_stop_words
from tickertalk.sources.loads import SnapshotTable
from tickertalk.sources.tables import RAW_POSTS, STORED_METRICS, repartition_if_small
from tickertalk.streaming.base import StreamJob, cached


def _upsert_counts(
    published_df: DataFrame, updates_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert the updated counts into the published counts by key."""
    return updates_df.unionByName(
        published_df.join(updates_df, list(key_columns), "left_anti").select(
            *updates_df.columns
        )
    )


class LiveSummary(StreamJob):
    """Publishes the summary `panels` over all metrics rows after each micro-batch."""

    source = STORED_METRICS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: DataFrame,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        super().__init__(spark, output)
        self.stop_words = stop_words
        self.tracked = tracked
        self.table = SnapshotTable(spark, f"{output}/panels", PANEL_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        missing_id_error = raise_error(
            lit(
                "rows without a metric_id are no metrics history; a feed needs LiveDashboard"
            )
        )
        return panel_counts(
            stream.filter(isnotnull("metric_id") | missing_id_error.cast("boolean")),
            self.tracked,
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            # The top stock is recomputed. Only the "No data" placeholder, which has no stock row, is carried over.
            published_df = self.table.read(before=batch_id).filter(
                "panel != 'top_stock' OR n = 0"
            )
            counts = _upsert_counts(
                published_df.replace("top_stock", "stock", "panel"),
                rows,
                ["panel", "label"],
            )
            self.table.commit(
                select_panels(counts, self.stop_words, tracked=self.tracked), batch_id
            )


class DailyTopWords(StreamJob):
    """Publishes the `ranking` of each day's most frequent words after each micro-batch."""

    source = RAW_POSTS

    def __init__(
        self, spark: SparkSession, output: str, stop_words: DataFrame, count: int = 10
    ):
        super().__init__(spark, output)
        self.stop_words = stop_words
        self.count = count
        self.table = SnapshotTable(
            spark,
            f"{output}/ranking",
            "post_day date, place int, term string, n bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return token_counts(with_post_day(stream), ["post_day"])

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            updates_df = remove_stop_words(rows, self.stop_words)
            counts = _upsert_counts(
                self.table.read(before=batch_id), updates_df, ["post_day", "term"]
            )
            self.table.commit(top_n_terms(counts, ["post_day"], self.count), batch_id)


class SentimentScoring(StreamJob):
    """Scores posts with a saved model and publishes daily post counts per sentiment to `days`."""

    source = RAW_POSTS

    def __init__(self, spark: SparkSession, output: str, model: SentimentModel):
        super().__init__(spark, output)
        self.offered_model = model
        self.model = SentimentModel(spark, f"{output}/model")
        schema = "post_day date, sentiment string, posts bigint, day_posts bigint"
        self.table = SnapshotTable(spark, f"{output}/days", schema)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, snapshotting the model on the first run so that retraining cannot affect running counts."""
        self.model.versions.commit(self.offered_model.weights(), 0)
        return super().start(stream, interval)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_post_day(stream).select("row_id", "post_day", "title", "text")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        batch_counts = (
            self.model.predict(repartition_if_small(rows, "row_id"), ["post_day"])
            .groupBy("post_day", "predicted")
            .count()
        )
        self.table.commit(
            daily_counts(
                self.table.read(before=batch_id).drop("day_posts").union(batch_counts)
            ),
            batch_id,
        )
