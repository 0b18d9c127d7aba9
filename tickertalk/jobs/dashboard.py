"""Publish the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.labels import text_digest
from tickertalk.functions.text import has_text
from tickertalk.jobs.history_totals import HistoryTotals, compute_history_counts
from tickertalk.jobs.metrics import PolledMetrics
from tickertalk.operators.cloud import CLOUD_SCHEMA, WordCloud, count_bigrams
from tickertalk.operators.dashboard import (
    PANEL_SCHEMA,
    batch_panel_counts,
    mention_weight,
    select_panels,
)
from tickertalk.operators.terms import token_counts
from tickertalk.sources.loads import AppendTable, SnapshotTable


class Dashboard:
    """Maintains the `panels` and `cloud` tables under the output directory. Each refresh supersedes the last."""

    def __init__(
        self, spark: SparkSession, output: str, tracked: Tracked = DEFAULT_TRACKED_TERMS
    ):
        self.tracked = tracked
        self._panels = SnapshotTable(spark, f"{output}/panels", PANEL_SCHEMA)
        self._cloud = AppendTable(spark, f"{output}/cloud", CLOUD_SCHEMA)
        self._totals = HistoryTotals(spark, f"{output}/history_totals", tracked)

    def refresh(
        self, metrics: DataFrame, stop_words: DataFrame, weighted: bool = True
    ) -> DataFrame:
        """Run a full refresh from a metrics history with concatenated texts, and return the panels."""
        counts, bigrams = compute_history_counts(
            metrics, stop_words, self.tracked, weighted
        )
        return self._publish(
            counts,
            bigrams,
            stop_words,
            blank=metrics.filter(has_text("post_text")).isEmpty(),
        )

    def refresh_appended(
        self, metrics: DataFrame, stop_words: DataFrame, weighted: bool = True
    ) -> DataFrame:
        """Refresh incrementally from an append-only history, adding only new rows to the running totals."""
        counts, bigrams = self._totals.update(metrics, stop_words, weighted)
        return self._publish(counts, bigrams, stop_words, blank=bigrams.isEmpty())

    def refresh_polled(
        self,
        polled_metrics: PolledMetrics,
        stop_words: DataFrame,
        weighted: bool = True,
    ) -> DataFrame:
        """Run a full refresh from the metrics and posts stored by `polled_metrics`, and return the panels.

        Each post uses its batch's weight. Bigrams do not cross post boundaries, and a batch's placeholder
        sentiment is derived from the digests of all its posts.
        """
        texts = polled_metrics.accepted_texts().withColumn(
            "weight", mention_weight("ticker_mentions", weighted)
        )
        digests = texts.groupBy("arrival_batch").agg(
            F.sum(text_digest("text")).alias("digest")
        )
        batches = polled_metrics.read().join(digests, "arrival_batch")
        term_counts = token_counts(texts, weight="weight")
        counts = batch_panel_counts(batches, term_counts, weighted)
        bigrams = count_bigrams(texts, stop_words, weight="weight")
        return self._publish(
            counts, bigrams, stop_words, blank=texts.filter(has_text("text")).isEmpty()
        )

    def _publish(
        self, counts: DataFrame, bigrams: DataFrame, stop_words: DataFrame, blank: bool
    ) -> DataFrame:
        """Commit the word cloud, then the panels. The panels' load selects the current cloud, keeping both in sync."""
        load = max(self._panels.next_load(), self._cloud.next_load())
        if not blank:
            self._cloud.commit(WordCloud(bigrams, stop_words).spelled_weights(), load)
        self._panels.commit(
            select_panels(counts, stop_words, tracked=self.tracked), load
        )
        return self.panels()

    def panels(self) -> DataFrame:
        return self._panels.read()

    def cloud(self) -> DataFrame:
        """Return the word-cloud weights from the latest refresh, or no rows if all its text was blank."""
        current_loads = [
            load for load in self._panels.loads()[-1:] if self._cloud.has(load)
        ]
        return self._cloud.read_loads(current_loads).drop("load")
