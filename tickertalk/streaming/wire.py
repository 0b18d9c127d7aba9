"""Streaming jobs that reassemble and ingest raw feed traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from tickertalk.functions.text import has_text
from tickertalk.jobs.ingest import QUARANTINE_SCHEMA
from tickertalk.operators.lines import (
    POST_SCHEMA,
    assemble_lines,
    decode_lines,
    rejected_lines,
    resume_chunks,
    valid_posts,
)
from tickertalk.sources.loads import (
    AppendTable,
    ArrivalTable,
    KeyedTable,
    SnapshotTable,
)
from tickertalk.sources.scratch import materialize
from tickertalk.sources.tables import (
    JSON_LINES,
    WIRE_CHUNKS,
    WIRE_LINES,
    repartition_if_small,
)
from tickertalk.streaming.base import StreamJob, cached


class LineAssembly(StreamJob):
    """Reassembles chunks arriving in `chunk_id` order and appends the complete lines to `lines`.

    Each connection's partial line is buffered in `tails` and prepended to its next chunks. A chunk whose position
    has already been processed is a duplicate or arrived too late to be reassembled, and goes to `set_aside`.
    """

    source = WIRE_CHUNKS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        line_schema = "connection_id bigint, line_no bigint, line string"
        self.table = AppendTable(spark, f"{output}/lines", line_schema)
        self.tails = KeyedTable(
            spark,
            f"{output}/tails",
            f"{line_schema}, chunk_id bigint",
            ["connection_id"],
        )
        self.set_aside = AppendTable(spark, f"{output}/set_aside", WIRE_CHUNKS.schema)

    def store(self, rows: DataFrame, load: int) -> None:
        if load:
            rows, stale_chunks = resume_chunks(rows, self.tails.read(before=load))
            self.set_aside.commit(stale_chunks, load)
        lines = materialize(assemble_lines(rows))
        self.table.commit(lines.filter("finished").filter(has_text("line")), load)
        self.tails.commit(lines.filter("NOT finished"), load)


class Ingest(StreamJob):
    """Parses JSON lines into `raw_posts` and routes lines that are not valid posts to `quarantine`.

    A post's `row_id` is its line id and its `arrival_batch` is the micro-batch id, so the metrics jobs
    can read the table directly.
    """

    source = WIRE_LINES

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = ArrivalTable(
            spark,
            f"{output}/raw_posts",
            f"row_id bigint, stored_at timestamp, {POST_SCHEMA}",
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def store(self, rows: DataFrame, load: int) -> None:
        with cached(decode_lines(repartition_if_small(rows, "line_id"))) as decoded:
            self.quarantine.commit(rejected_lines(decoded), load)
            posts = valid_posts(decoded).withColumnsRenamed(
                {"line_id": "row_id", "received_at": "stored_at"}
            )
            self.table.commit(posts, load)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "row_id AS line_id", "title", "created_utc", "text", "created_date"
        )


class TextIngest(Ingest):
    """Ingests plain JSON Lines files, such as `FeedExport` output, generating an id for each line."""

    source = JSON_LINES

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.next_id = SnapshotTable(spark, f"{output}/next_id", "line_id bigint")

    def transform(self, stream: DataFrame) -> DataFrame:
        metadata_cols = {
            "connection_id": lit(None).cast("long"),
            "received_at": current_timestamp(),
        }
        return stream.withColumns(metadata_cols)

    def store(self, rows: DataFrame, load: int) -> None:
        first_id = self.next_id.read(before=load).first().line_id if load else 0
        super().store(
            materialize(
                rows.withColumn("line_id", monotonically_increasing_id() + first_id)
            ),
            load,
        )
        quarantined = self.quarantine.read_loads([load])
        posts = self.table.read_loads([load])
        assigned_ids = quarantined.select("line_id").union(posts.select("row_id"))
        self.next_id.commit(
            assigned_ids.agg(
                coalesce(F.max("line_id") + 1, lit(first_id)).alias("line_id")
            ),
            load,
        )
