"""The end-to-end batch pipeline: feed, JSON lines, raw table, metrics, KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, unix_seconds

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.times import hour_start
from tickertalk.functions.wire import encode_post
from tickertalk.jobs.metrics import PolledMetrics
from tickertalk.operators.lines import POST_SCHEMA, decode_lines, valid_posts
from tickertalk.operators.metrics import compute_kpis
from tickertalk.operators.ordering import first_per_key
from tickertalk.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertalk.sources.loads import AppendTable, LineTable


class Application:
    """Runs the four pipeline stages in order under one output directory.

    Each stage incrementally processes the previous stage's output. Rerunning on the same feed is a
    no-op; rerunning on a feed with new rows, or after a crash, processes whatever is outstanding.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        community: str = DEFAULT_COMMUNITY,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
    ):
        self.community = community
        self.tracked = tracked
        self.lines = LineTable(spark, f"{output}/lines")
        self.raw = AppendTable(
            spark,
            f"{output}/raw_posts",
            f"row_id bigint, arrival_batch bigint, {POST_SCHEMA}",
        )
        self.polls = PolledMetrics(spark, output, tracked)

    def run(self, feed: DataFrame) -> DataFrame:
        """Update all tables and return the mention-weighted KPIs."""
        self._export(feed)
        self._ingest()
        self._measure()
        return compute_kpis(self.polls.read(), self.tracked, weighted=True).drop(
            "batches"
        )

    def _export(self, feed: DataFrame) -> None:
        """Write new posts as JSON lines, with two envelope fields identifying the delivery and arrival batch."""
        posts = first_per_key(
            filter_by_community(feed, self.community),
            ["connection_id", "id"],
            "delivery_id",
        )
        posts = posts.withColumnRenamed("delivery_id", "row_id")
        load = self.lines.next_load()
        if load:
            posts = posts.join(
                _with_envelope_columns(self.lines.read()), "row_id", "left_anti"
            )
            if posts.isEmpty():
                return
        arrival_batch = hour_start(unix_seconds("received_at")).alias("arrival_batch")
        self.lines.commit(
            posts.select(encode_post("row_id", arrival_batch).alias("line")), load
        )

    def _ingest(self) -> None:
        for load in range(self.raw.next_load(), self.lines.next_load()):
            self.raw.commit(
                valid_posts(
                    decode_lines(_with_envelope_columns(self.lines.read_loads([load])))
                ),
                load,
            )

    def _measure(self) -> None:
        for load in range(self.polls.table.next_load(), self.raw.next_load()):
            # New posts may fall in an hour that already has a metrics row, which must then be recomputed.
            first_batch = (
                self.raw.read_loads([load]).agg(F.min("arrival_batch")).first()[0]
                if load
                else None
            )
            self.polls.add(
                self.raw.read(before=load + 1), load, replay_from=first_batch
            )


def _with_envelope_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line", inline(array(from_json("line", "row_id bigint, arrival_batch bigint")))
    )
