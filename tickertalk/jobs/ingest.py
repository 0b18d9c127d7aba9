"""Ingest received traffic into the raw and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.operators.lines import (
    POST_SCHEMA,
    assemble_lines,
    decode_lines,
    rejected_lines,
    resume_chunks,
    valid_posts,
)
from tickertalk.sources.loads import AppendTable, ArrivalTable, KeyedTable
from tickertalk.sources.scratch import materialize

QUARANTINE_SCHEMA = "line_id bigint, connection_id bigint, reason string, line string"


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append invalid lines to a quarantine table, skipping those already stored, and return the table."""
    quarantine = AppendTable(lines.sparkSession, path, QUARANTINE_SCHEMA)
    quarantine.append_new(rejected_lines(decode_lines(lines)), ["line_id"])
    return quarantine.read()


class CaptureBackfill:
    """Backfills `raw_posts` and `quarantine` under the output directory from captured chunks.

    A capture can be loaded in full, replayed, or loaded in consecutive parts. Each connection's unterminated
    last line is stored in `ends` so the next part can continue it. If that line is not yet a valid post, it is
    quarantined in `ends` rather than `quarantine`, so the rejection clears once the line is completed.
    """

    def __init__(self, spark: SparkSession, output: str):
        key_schema = "connection_id bigint, line_no bigint"
        reject_schema = f"{key_schema}, reason string, line string"
        self.raw = ArrivalTable(
            spark, f"{output}/raw_posts", f"{key_schema}, {POST_SCHEMA}"
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", reject_schema)
        self.ends = KeyedTable(
            spark,
            f"{output}/ends",
            f"{reject_schema}, chunk_id bigint",
            ["connection_id"],
        )
        self.loaded = AppendTable(
            spark, f"{output}/loaded_chunks", "connection_id bigint, chunk_id bigint"
        )

    def run(self, chunks: DataFrame) -> DataFrame:
        """Load the capture and return the raw table. Raise if a new chunk precedes its connection's last loaded one."""
        if self.ends.loads():
            chunks, earlier_chunks = resume_chunks(chunks, self.ends.read())
            if late_chunk := earlier_chunks.join(
                self.loaded.read(), self.loaded.columns, "left_anti"
            ).first():
                raise ValueError(
                    f"chunk {late_chunk.chunk_id} belongs before what was loaded of connection {late_chunk.connection_id}; "
                    "load the whole capture into a new folder"
                )
        key_columns = ["connection_id", "line_no"]
        lines = materialize(assemble_lines(chunks))
        decoded = materialize(decode_lines(lines))
        self.quarantine.append_new(
            rejected_lines(decoded.filter("finished")), key_columns
        )
        self.raw.append_new(valid_posts(decoded), key_columns)
        self.loaded.append_new(chunks, self.loaded.columns)
        reject_reasons = decoded.filter("NOT finished").select(*key_columns, "reason")
        self.ends.commit(
            lines.filter("NOT finished").join(reject_reasons, key_columns, "left"),
            self.ends.next_load(),
        )
        return self.raw.read().drop("arrival_batch")

    def rejects(self) -> DataFrame:
        """Return all currently rejected lines, including unterminated ones."""
        return self.quarantine.read().union(
            self.ends.read().filter("reason IS NOT NULL").drop("chunk_id")
        )
