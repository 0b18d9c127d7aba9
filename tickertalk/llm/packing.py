"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split (Ding et al. 2024, "Fewer truncations improve
language modeling"). A packing plan is computed from the histogram of piece lengths, and each piece is
then assigned a slot by its rank among pieces of the same length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
)

from tickertalk.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_range_ids,
    concat_ranges,
)
from tickertalk.llm.configurations import Configuration, plan_configurations
from tickertalk.llm.tables import hash_bucket, checkpoint_to_storage, get_document_texts
from tickertalk.llm.text import limit_batch_bytes
from tickertalk.llm.token_ids import Encoder
from tickertalk.operators.joins import shuffle_partitions

_BATCH_BYTES = 40 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`) and pack their pieces into sequences of at most `capacity` tokens.

    `tokenizer_json` is the content of a tokenizer file, and `end_id` is appended to every document. Returns
    `doc_id`, `piece`, `start` (within the document), `length`, `ids_crc32`, `sequence_id` and `offset`, plus
    the token `ids` if `with_ids` is set.

    Null and empty texts encode as just `end_id`. Rows with a null id are dropped, duplicate ids keep the
    maximum text, and other columns are ignored. Empty input gives an empty result. Pieces of equal length
    are assigned by `doc_id` and `piece`, so the result does not depend on input order.
    """
    pieces = checkpoint_to_storage(
        _pieces(get_document_texts(docs), tokenizer_json, end_id, capacity, with_ids),
        "pieces",
    )
    # Safe to collect: the histogram has at most `capacity` rows, and the plan a few times as many.
    configurations = plan_configurations(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    slots = broadcast(_build_slots(docs.sparkSession, configurations))
    packed_pieces = (
        _rank_within_length(pieces)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return packed_pieces.selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed `with_ids` into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            doc_ids = batch["doc_id"].to_numpy()
            for token_ids, offsets in encoder.encode(batch["text"]):
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                encoded_doc_ids, doc_ids = np.split(doc_ids, [len(offsets) - 1])
                pieces = _split_into_pieces(
                    encoded_doc_ids, terminated_ids, np.diff(offsets) + 1, capacity
                )
                yield pieces if with_ids else pieces.drop_columns("ids")

    return docs.mapInArrow(
        encode_and_split,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def _split_into_pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_index = offsets_to_range_ids(lengths_to_offsets(counts))
    piece_index = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_index],
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
            ],
            "ids": list_array(token_ids.view("<i4"), offsets),
        }
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, salting the window so frequent lengths are ranked in parallel."""
    pieces = pieces.withColumn(
        "cell", hash_bucket(shuffle_partitions(pieces), "doc_id", "piece")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        pieces.groupBy("length", "cell")
        .count()
        .select("length", "cell", preceding_count.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "cell").orderBy("doc_id", "piece")
    )
    return pieces.join(bucket_offsets, ["length", "cell"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )


def _build_slots(
    spark: SparkSession, configurations: Sequence[Configuration]
) -> DataFrame:
    """Build a lookup table of the rank range, first sequence and first offset per configuration and piece length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for piece_counts, n_sequences in configurations:
        offset = 0
        for length, copies in piece_counts.items():
            rows.append(
                (
                    length,
                    copies,
                    next_rank[length],
                    next_rank[length] + copies * n_sequences,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    columns = [
        "length",
        "copies",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
