"""Base classes and helpers for streaming jobs: query startup and deduplication by key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tickertalk.operators.ordering import first_per_key
from tickertalk.session import configured, is_local_mode
from tickertalk.sources.files import Folder
from tickertalk.sources.loads import AppendTable
from tickertalk.sources.tables import Table

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# State such as seen IDs outgrows the heap, so use RocksDB unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults, overridden by any values set on the session."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, so Spark's default of 200 is only suitable for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # The default checkpoint file manager spawns a process for each rename on a local file system.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def consume_batch(rows: DataFrame) -> None:
    """Force evaluation of every row. Streaming state only advances if the whole micro-batch is consumed."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache and fully consume a micro-batch, for jobs that reuse it or may read only part of it.

    Set `eager=False` if the job's first action reads every row anyway, as that populates the cache.
    """
    rows.persist()
    try:
        if eager:
            consume_batch(rows)
        yield rows
    finally:
        rows.unpersist()


class StreamJob:
    """A streaming query and the tables it maintains under one output directory.

    The checkpoint is stored in the same directory because the tables use its micro-batch IDs as
    load IDs. Recreating the job with the same directory resumes from that checkpoint.
    """

    source: Table
    table: AppendTable

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. For aggregations, each micro-batch contains only the updated rows."""
        return stream

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently. After a failure, the batch is replayed with the same rows."""
        if self.table.has(batch_id):
            consume_batch(rows)
        else:
            self.table.commit(rows, batch_id)

    def result(self) -> DataFrame:
        """Return the output committed so far. Safe to read while the job is running."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream with the source's columns, triggering every `interval` or with `availableNow`."""
        checkpoint = Folder(self.spark, f"{self.output}/_checkpoint")
        if not checkpoint.exists() and self.table.loads():
            # A new query would restart batch IDs at 0 and skip its first micro-batches as already committed.
            raise FileNotFoundError(
                f"{self.output} holds tables but not the checkpoint that belongs to them"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with configured(stream.sparkSession, _stream_settings(stream.sparkSession)):
            return writer.start(checkpointLocation=checkpoint.path)

    def follow(
        self,
        path: str,
        interval: str | None = None,
        max_files: int | None = None,
        file_format: str | None = None,
    ) -> StreamingQuery:
        """Start the query with the files at `path` as its source."""
        source = replace(
            self.source, file_format=file_format or self.source.file_format
        )
        return self.start(source.stream(self.spark, path, max_files), interval)

    def catch_up(self, path: str, max_files: int | None = None) -> DataFrame:
        """Process all new files at `path`, stop the query and return the result."""
        query = self.follow(path, max_files=max_files)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries. Restore the session's setting, since the rest is batch processing.
        with configured(
            batch_df.sparkSession,
            {AQE_ENABLED_KEY: self.spark.conf.get(AQE_ENABLED_KEY)},
        ):
            self.store(batch_df, batch_id)


class FirstArrivalJob(StreamJob):
    """Deduplicates a stream by `key`, keeping the row with the lowest `order` from each key's first micro-batch.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all rows of a
    hot key to one task. Instead, the state is a running count per key, partially aggregated before
    the shuffle and unioned with the rows. A key is new if and only if its running count equals its
    count in the current micro-batch.
    """

    key: Sequence[str]
    order: str

    def candidates(self, stream: DataFrame) -> DataFrame:
        """Return the rows to deduplicate."""
        return stream

    def transform(self, stream: DataFrame) -> DataFrame:
        rows = self.candidates(stream)
        return rows.unionByName(
            rows.groupBy(*self.key).agg(count("*").alias("so_far")),
            allowMissingColumns=True,
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = expr("max(so_far) = count_if(so_far IS NULL) AS is_new")
        deduplicated_df = first_per_key(batch_df, self.key, self.order, is_new)
        super()._process(
            deduplicated_df.filter("is_new").drop("so_far", "is_new"), batch_id
        )
