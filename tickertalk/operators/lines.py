"""Reassemble captured chunks into lines and parse the lines into posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
)

from tickertalk.functions.arrays import evaluate_once
from tickertalk.functions.text import has_text
from tickertalk.functions.times import build_time_columns
from tickertalk.functions.wire import validate_post, parse_post_fast
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_preceding_sum
from tickertalk.sources.scratch import materialize

POST_SCHEMA = "title string, created_utc bigint, text string, created_date string"


def assemble_lines(chunks: DataFrame) -> DataFrame:
    """Concatenate each connection's chunks in order and split them on newlines.

    Returns `connection_id`, a 1-based `line_no`, `line`, `finished` and `chunk_id` (the line's last
    chunk). Every connection ends with one unfinished line, which may be empty. The optional input
    column `skipped_lines` counts lines that the connection completed before the chunk and that are
    not included in `chunks`.

    A running newline count assigns each chunk fragment to its line, so text is only grouped by line
    and a long connection is distributed across all tasks.
    """
    key_cols = ["connection_id", "chunk_id"]
    skipped = (
        coalesce("skipped_lines", lit(0))
        if "skipped_lines" in chunks.columns
        else lit(0)
    )
    newlines = octet_length("payload") - octet_length(replace("payload", lit("\n")))
    counts = chunks.groupBy(*key_cols).agg(
        F.max(skipped).alias("skipped"), F.max(skipped + newlines).alias("lines")
    )
    counts = with_preceding_sum(
        counts, "chunk_id", {"lines_before": "lines"}, ["connection_id"]
    )
    first_lines = counts.selectExpr(
        *key_cols,
        "lines_before + skipped + 1 AS first_line",
        "lines - skipped AS feeds"
    )

    fragments = (
        chunks.select(*key_cols, "payload")
        .dropDuplicates(key_cols)
        .join(first_lines, key_cols)
        .select(
            *key_cols,
            "first_line",
            "feeds",
            posexplode(split("payload", "\n")).alias("pos", "piece")
        )
    )
    sorted_fragments = sort_array(collect_list(struct("chunk_id", "piece")))
    return fragments.groupBy("connection_id", expr("first_line + pos AS line_no")).agg(
        array_join(sorted_fragments["piece"], "").alias("line"),
        expr("bool_or(pos < feeds) AS finished"),
        F.max("chunk_id").alias("chunk_id"),
    )


def resume_chunks(
    chunks: DataFrame, partial_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resume from the unfinished lines left by `assemble_lines`.

    Returns two DataFrames: the chunks to assemble next (each connection's partial line plus its newer
    chunks), and the late or replayed chunks at or before a partial line's last chunk.
    """
    partial_lines = materialize(
        partial_lines.join(
            chunks.select("connection_id").distinct(), "connection_id", "left_semi"
        )
    )
    offsets = partial_lines.selectExpr("connection_id", "chunk_id AS last_chunk")
    with_offsets = lookup_join(chunks, offsets, ["connection_id"], "chunk_id", "left")
    new_chunks = with_offsets.filter(
        "last_chunk IS NULL OR chunk_id > last_chunk"
    ).drop("last_chunk")
    carryover = partial_lines.selectExpr(
        "chunk_id", "connection_id", "line AS payload", "line_no - 1 AS skipped_lines"
    )
    return new_chunks.unionByName(
        carryover, allowMissingColumns=True
    ), with_offsets.filter("chunk_id <= last_chunk")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, then parse and validate the rest.

    Valid rows contain the post fields. Invalid rows keep the raw `line` and a rejection `reason`.
    """
    parsed = lines.filter(has_text("line")).withColumn(
        "quick", evaluate_once(parse_post_fast("line"))
    )
    validated = parsed.withColumn(
        "post", evaluate_once(validate_post("line", col("quick")))
    ).drop("quick")
    fields = {
        name: col("post")[name] for name in ("reason", "title", "created_utc", "text")
    }
    fields["line"] = expr("if(post.reason IS NULL, NULL, line)")
    return (
        validated.withColumns(fields)
        .withColumns(build_time_columns("created_utc"))
        .drop("post")
    )


def valid_posts(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL").drop("reason", "line")


def rejected_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL").drop(
        "title", "created_utc", "text", "created_date"
    )
