"""Models and sketches persisted for repeated queries. Each save creates a new version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertalk.operators import sentiment, sketches
from tickertalk.operators.posts import with_post_day
from tickertalk.sources.loads import SnapshotTable


class SentimentModel:
    """A sentiment classifier, persisted as a table of word weights."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = SnapshotTable(spark, path, sentiment.MODEL_SCHEMA)

    def train(self, posts: DataFrame, votes: DataFrame) -> None:
        """Train on the posts that have votes, labelled by majority vote, and save a new model version."""
        labelled_posts = posts.join(sentiment.majority_vote_labels(votes), "row_id")
        self.versions.commit(sentiment.train(labelled_posts), self.versions.next_load())

    def weights(self) -> DataFrame:
        if not self.versions.loads():
            raise FileNotFoundError(
                f"no model has been trained in {self.versions.path}"
            )
        return self.versions.read()

    def predict(
        self, posts: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the `predicted` label and its `confidence` for each `row_id`, with any passthrough columns."""
        return sentiment.predict(posts, self.weights(), passthrough_columns)


class SeenIds:
    """A Bloom filter of the stored post ids. Its bit array uses less than three bytes per id."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = SnapshotTable(spark, path, sketches.BLOOM_FILTER_SCHEMA)

    def rebuild(self, posts: DataFrame) -> None:
        self.versions.commit(
            sketches.build_bloom_filter(posts, "post_id"), self.versions.next_load()
        )

    def check(self, feed: DataFrame) -> DataFrame:
        """Return each feed `id` with its `deliveries` count and `maybe_seen`, which is false only for new posts."""
        delivery_counts = (
            feed.select("id", "delivery_id")
            .distinct()
            .groupBy("id")
            .count()
            .toDF("id", "deliveries")
        )
        return sketches.probe_bloom_filter(delivery_counts, "id", self.versions.read())


class DailySketches:
    """Stores one sketch per day and entity kind, for estimating distinct entity counts over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = SnapshotTable(
            spark, path, "post_day date, kind string, sketch binary"
        )

    def add(self, posts: DataFrame) -> None:
        """Merge the posts into the daily sketches. Adding the same post again has no effect."""
        new_sketches = sketches.build_entity_sketches(
            with_post_day(posts), ["post_day"]
        ).drop("occurrences")
        merged = sketches.merge_sketches(
            new_sketches.union(self.versions.read()), ["post_day", "kind"]
        )
        self.versions.commit(merged, self.versions.next_load())

    def rolling(self, days: int = 7) -> DataFrame:
        return sketches.estimate_rolling_distinct_counts(self.versions.read(), days)
