"""Maintenance jobs for the raw table.

Rewrite jobs write to a new directory, which becomes visible only once the write is complete. The
source table is never modified; point readers at the new table and retire the old one when ready.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tickertalk.functions.times import epoch_to_date
from tickertalk.operators.ordering import first_per_key
from tickertalk.operators.posts import feed_to_raw_posts, repair_timestamps
from tickertalk.operators.repeats import first_copies
from tickertalk.sources.files import Folder
from tickertalk.sources.loads import AppendTable
from tickertalk.sources.tables import RAW_POSTS


def _rewrite_table(df: DataFrame, target: str, *partition_by: str) -> DataFrame:
    with Folder(df.sparkSession, target).staged() as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def deduplicate_raw_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write and return a deduplicated table, keeping the first stored copy of each post."""
    return _rewrite_table(first_copies(RAW_POSTS.read(spark, source)), target)


def upgrade(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write and return a migrated table with the full schema in every file, an event time and UTC dates."""
    return _rewrite_table(repair_timestamps(RAW_POSTS.read(spark, source)), target)


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact the table into a few files per `post_day` partition, and return per-day statistics for the result.

    The rebalance hint coalesces small partitions and splits large ones, so file sizes follow
    `spark.sql.adaptive.advisoryPartitionSizeInBytes` regardless of data skew.
    """
    posts = RAW_POSTS.read(spark, source).withColumn(
        "post_day", epoch_to_date("created_utc")
    )
    rebalanced = posts.hint("rebalance", "post_day").sortWithinPartitions(
        "post_day", "row_id"
    )
    return (
        _rewrite_table(rebalanced, target, "post_day")
        .groupBy("post_day")
        .agg(
            count("*").alias("posts"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            expr("sum(coalesce(length(text), 0)) AS text_chars"),
            count_distinct("_metadata.file_path").alias("files"),
        )
    )


class RawMerge:
    """Runs insert-only merges of feeds into a raw table: new ids are inserted and existing rows are unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, RAW_POSTS.schema)
        if any(
            not name.startswith(("load=", "_", "."))
            for name in self.table.folder.names("*")
        ):
            raise ValueError(
                f"{path} holds files that no merge wrote; seed a new folder from it instead"
            )

    def seed(self, posts: DataFrame) -> None:
        """Initialize the table from existing posts. No-op if it is already initialized."""
        self.table.commit(posts, 0)

    def merge(self, feed: DataFrame, even_if_empty: bool = False) -> DataFrame:
        """Insert the first delivery of each new id, and return the table.

        `even_if_empty` commits a load without first checking whether there are any new ids.
        """
        posts = feed_to_raw_posts(first_per_key(feed, ["id"], "delivery_id"))
        self.table.append_new(
            posts.withColumn("row_id", lit(None).cast("long")),
            ["post_id"],
            even_if_empty,
        )
        return self.table.read()
