"""Input table definitions with batch and streaming readers."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickertalk.sources.files import Folder

logger = logging.getLogger(__name__)


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-row DataFrame from column expressions. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        single_row_df(spark, expr(f"CAST(NULL AS struct<{schema}>) AS row"))
        .select("row.*")
        .limit(0)
    )


def has_too_few_splits(df: DataFrame) -> bool:
    """Return whether a scan would leave at least half of the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive text processing; large scans are not shuffled."""
    if has_too_few_splits(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_key
        )
    return df


@dataclass(frozen=True)
class Table:
    """A table definition with an explicit schema, so columns missing from a file are read as null."""

    name: str
    schema: str
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.{self.file_format}"

    def load(
        self, spark: SparkSession, data_dir: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read the table from its path under `data_dir`."""
        return self.read(spark, self.path(data_dir), missing_ok)

    def read(
        self, spark: SparkSession, path: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read a file or directory. With `missing_ok`, return an empty DataFrame if the path does not exist."""
        if missing_ok and not Folder(spark, path).exists():
            return empty_df(spark, self.schema)
        return spark.read.load(
            path, self.file_format, self.schema, lineSep="\n"
        ).selectExpr(*self.columns)

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Read a file or directory as a stream, oldest files first and at most `max_files` per micro-batch.

        The stream waits for a missing directory to appear, so pipeline stages can start in any order.
        """
        reader = (
            spark.readStream.format(self.file_format)
            .schema(self.schema)
            .option("lineSep", "\n")
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        folder = Folder(spark, path)
        if not folder.exists():
            logger.warning(
                "%s does not exist yet; the stream has no rows until it does", path
            )
        if not folder.is_folder():
            # The file source requires an existing directory unless the path is a glob pattern.
            path = f"{folder.path[:-1]}[{folder.path[-1]}]"
        if not folder.names("{" + ",".join(self.columns) + "}=*"):
            # Subdirectories that are not partitions of a schema column may appear while the stream runs.
            reader = reader.option("recursiveFileLookup", True)
        return reader.load(path).selectExpr(*self.columns)


SUBMISSIONS = Table(
    "submissions",
    "delivery_id bigint, connection_id bigint, received_at timestamp, id string, community string, "
    "title string, created_utc double, selftext string",
)
WIRE_CHUNKS = Table(
    "wire_chunks", "chunk_id bigint, connection_id bigint, payload string"
)
WIRE_LINES = Table(
    "wire_lines",
    "line_id bigint, connection_id bigint, received_at timestamp, line string",
)
JSON_LINES = Table("lines", "line string", "text")
RAW_POSTS = Table(
    "raw_posts",
    "row_id bigint, arrival_batch bigint, stored_at timestamp, post_id string, community string, "
    "title string, created_utc bigint, text string, created_date string",
)
STORED_METRICS = Table(
    "stored_metrics",
    "metric_id bigint, mentioned_users bigint, referenced_posts bigint, urls_shared bigint, "
    "nvidia_count bigint, aapl_count bigint, elon_count bigint, post_text string",
)
SENTIMENT_LABELS = Table(
    "sentiment_labels", "row_id bigint, annotator string, label string"
)
WATCH_TERMS = Table("watch_terms", "term_id bigint, term string, kind string")
STOP_WORDS = Table("stop_words", "word string")
