"""Restate historical daily metrics, reporting corrected values alongside the originally polled ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickertalk.functions.entities import Tracked
from tickertalk.functions.times import epoch_to_date
from tickertalk.jobs.raw_table import RawMerge
from tickertalk.operators.high_water import accepted_posts
from tickertalk.operators.metrics import metrics_schema, compute_metrics_by_key
from tickertalk.operators.repeats import first_copies
from tickertalk.sources.loads import SnapshotTable
from tickertalk.sources.tables import RAW_POSTS

_NO_KEYWORDS = Tracked(keywords={})


class Restatement:
    """Maintains three tables under the output directory without modifying the raw table.

    `merged` is a copy of the raw table plus posts found only in the feed, `posts` is its deduplicated form,
    and `days` holds the daily metrics. Rerunning on the same input is a no-op; rerunning on input with new
    rows, or after a crash, processes whatever is outstanding.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.merged = RawMerge(spark, f"{output}/merged")
        self.posts = SnapshotTable(spark, f"{output}/posts", RAW_POSTS.schema, keep=2)
        daily_schema = f"basis string, post_day date, {metrics_schema(_NO_KEYWORDS)}"
        self.days = SnapshotTable(spark, f"{output}/days", daily_schema)

    def run(self, raw_posts: DataFrame, feed: DataFrame) -> DataFrame:
        """Update the tables and return metrics per `post_day` (including null) and `basis` ("polled" or "restated")."""
        merged_table = self.merged.table
        has_new_rows = merged_table.append_new(raw_posts, ["row_id"])
        feed_load = merged_table.next_load()
        # New raw rows force a restatement anyway, so in that case skip checking whether the feed adds any posts.
        self.merged.merge(feed, even_if_empty=has_new_rows)
        load = merged_table.loads()[-1]
        posts = first_copies(merged_table.read(before=feed_load)).drop("copies")
        if load == feed_load:
            # The merge inserted only new, unique ids, so its rows can skip the deduplication shuffle.
            posts = posts.unionByName(merged_table.read_loads([load]).drop("load"))
        self.posts.commit(posts, load)
        if not self.days.has(load):
            daily_texts = _select_daily_texts(
                accepted_posts(raw_posts), "polled"
            ).union(_select_daily_texts(self.posts.read(), "restated"))
            self.days.commit(
                compute_metrics_by_key(
                    daily_texts, ["basis", "post_day"], _NO_KEYWORDS
                ),
                load,
            )
        return self.days.read()


def _select_daily_texts(posts: DataFrame, basis: str) -> DataFrame:
    return posts.select(
        lit(basis).alias("basis"),
        epoch_to_date("created_utc").alias("post_day"),
        "text",
    )
