"""Streaming jobs that update the word cloud and the full dashboard from the feed.

Both maintain running totals of words and bigrams. New posts are tokenized once and merged into the totals,
so the cost of publishing scales with vocabulary size and historical posts are never rescanned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, explode, expr, lit

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.labels import text_digest
from tickertalk.operators.cloud import CLOUD_SCHEMA, WordCloud, count_bigrams
from tickertalk.operators.dashboard import (
    PANEL_SCHEMA,
    batch_panel_counts,
    mention_weight,
    select_panels,
)
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertalk.operators.terms import token_counts
from tickertalk.sources.loads import AppendTable, SnapshotTable
from tickertalk.sources.scratch import materialize
from tickertalk.sources.tables import SUBMISSIONS
from tickertalk.streaming.base import FirstArrivalJob, cached
from tickertalk.streaming.metrics import LiveApplication

_BIGRAM_SCHEMA = "first string, second string, n bigint"


def _accumulate_counts(
    totals: SnapshotTable, counts: DataFrame, load: int
) -> DataFrame:
    """Merge `counts` into `totals` and return the result. The last column is summed; the others form the key."""
    *key_cols, sum_col = totals.columns
    combined = totals.read(before=load).union(counts.select(*totals.columns))
    totals.commit(combined.groupBy(*key_cols).agg(F.sum(sum_col).alias(sum_col)), load)
    return totals.read()


class LiveWordCloud(FirstArrivalJob):
    """Publishes one community's cumulative word cloud to `cloud` after each micro-batch with new posts."""

    source = SUBMISSIONS
    key = ("id",)
    order = "delivery_id"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: DataFrame,
        community: str = DEFAULT_COMMUNITY,
    ):
        super().__init__(spark, output)
        self.stop_words = stop_words
        self.community = community
        self.totals = SnapshotTable(spark, f"{output}/totals", _BIGRAM_SCHEMA, keep=2)
        self.table = SnapshotTable(spark, f"{output}/cloud", CLOUD_SCHEMA)

    def candidates(self, stream: DataFrame) -> DataFrame:
        return filter_by_community(stream, self.community).selectExpr(
            "id", "delivery_id", "selftext AS text"
        )

    def store(self, rows: DataFrame, load: int) -> None:
        with cached(rows):
            if self.table.has(load) or rows.isEmpty():
                return
            totals = _accumulate_counts(
                self.totals, count_bigrams(rows, self.stop_words), load
            )
        self.table.commit(WordCloud(totals, self.stop_words).spelled_weights(), load)


class LiveDashboard(LiveApplication):
    """Updates the full dashboard from a single stream: `raw_posts`, `metrics`, `panels` and `cloud`.

    An arrival batch covers one hour of deliveries, and its weight grows as more of its posts arrive. Each load
    therefore also stores per-batch `counts`, so the totals can be adjusted by reading only the earlier loads
    of the affected batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: DataFrame,
        community: str = DEFAULT_COMMUNITY,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
        weighted: bool = True,
    ):
        super().__init__(spark, output, community, tracked)
        self.stop_words = stop_words
        self.weighted = weighted
        # The word panel and the cloud tokenize text differently; `is_term` flags the counts for the panel.
        self.counts = AppendTable(
            spark,
            f"{output}/counts",
            f"arrival_batch bigint, is_term boolean, {_BIGRAM_SCHEMA}",
        )
        self.totals = SnapshotTable(
            spark, f"{output}/totals", f"is_term boolean, {_BIGRAM_SCHEMA}", keep=2
        )
        self.digests = SnapshotTable(
            spark, f"{output}/digests", "arrival_batch bigint, digest bigint", keep=2
        )
        self.cloud = SnapshotTable(spark, f"{output}/cloud", CLOUD_SCHEMA)
        self.panels = SnapshotTable(spark, f"{output}/panels", PANEL_SCHEMA)

    def add_posts(self, posts: DataFrame, load: int) -> None:
        super().add_posts(posts, load)
        if self.panels.has(load) or posts.isEmpty():
            return
        if not self.totals.has(load):
            self.counts.commit(self._counts(posts), load)
            _accumulate_counts(self.totals, self._gains(load), load)
        totals = self.totals.read()
        digests = _accumulate_counts(
            self.digests, posts.withColumn("digest", text_digest("text")), load
        )

        if not self.cloud.has(load):
            self.cloud.commit(
                WordCloud(
                    totals.filter("NOT is_term"), self.stop_words
                ).spelled_weights(),
                load,
            )
        term_counts = totals.filter("is_term").withColumnRenamed("first", "term")
        panel_counts = batch_panel_counts(
            self.metrics.read().join(digests, "arrival_batch"),
            term_counts,
            self.weighted,
        )
        self.panels.commit(
            select_panels(panel_counts, self.stop_words, tracked=self.tracked), load
        )

    def result(self) -> DataFrame:
        return self.panels.read()

    def _counts(self, posts: DataFrame) -> DataFrame:
        term_counts = token_counts(posts, ["arrival_batch"]).withColumnRenamed(
            "term", "first"
        )
        bigram_counts = count_bigrams(
            posts, self.stop_words, ["arrival_batch"]
        ).withColumn("is_term", lit(False))
        return bigram_counts.unionByName(
            term_counts.withColumn("is_term", lit(True)), allowMissingColumns=True
        )

    def _gains(self, load: int) -> DataFrame:
        """Return the weighted count deltas for a load.

        New counts are multiplied by their batch's current weight, and earlier counts by the increase in that weight.
        """
        weight = mention_weight("ticker_mentions", self.weighted)
        current_metrics = self.metrics.table.read_loads([load]).filter(
            array_contains("loads", load)
        )
        previous_weights = self.metrics.table.read(before=load).select(
            "arrival_batch", weight.alias("earlier_weight")
        )
        updated_batches = current_metrics.select(
            "arrival_batch", "loads", weight.alias("weight")
        )
        updated_batches = materialize(
            updated_batches.join(previous_weights, "arrival_batch", "left")
        )
        loads_to_reweight = (
            updated_batches.filter("weight > earlier_weight")
            .select(explode("loads"))
            .distinct()
        )
        counts = self.counts.read_loads(
            sorted({load, *(row[0] for row in loads_to_reweight.collect())})
        )
        counts_with_weights = lookup_join(
            counts, updated_batches.drop("loads"), ["arrival_batch"], "first"
        )
        return counts_with_weights.withColumn(
            "n", expr(f"n * if(load = {load}, weight, weight - earlier_weight)")
        )
