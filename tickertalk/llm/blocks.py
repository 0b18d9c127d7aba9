"""Shuffle numeric columns as compressed blocks.

Some operators compute a count for nearly every word in a corpus, and one Spark row per word would be
several times larger than the text itself. Instead, they pre-aggregate within each partition and shuffle
one compressed row per (`source`, `target`) pair. Even a hot key then reaches its target only once per
source, and replies can omit keys because they preserve the order of the request.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tickertalk.llm.arrays import run_offsets, run_starts
from tickertalk.llm.tables import apply_per_group, checkpoint_to_storage
from tickertalk.llm.text import limit_batch_bytes

_SCHEMA = "kind string, source long, target long, payload binary"
_COLUMN_HEADER = "<cI"
_TEXT_BYTES_PER_BLOCK = 1000


class Block(NamedTuple):
    kind: str
    source: int
    target: int
    payload: bytes


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize numeric columns, downcasting where possible and compressing one byte plane at a time."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in map(_downcast, columns):
        chunks.append(
            compressor.compress(
                struct.pack(_COLUMN_HEADER, column.dtype.char.encode(), len(column))
            )
        )
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            chunks += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Deserialize a `pack_columns` payload into int64 or float64 columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    columns, offset = [], 0
    while offset < len(data):
        type_code, length = struct.unpack_from(_COLUMN_HEADER, data, offset)
        offset += struct.calcsize(_COLUMN_HEADER)
        column = np.empty(length, type_code.decode())
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        columns.append(
            column.astype(np.float64 if column.dtype.kind == "f" else np.int64)
        )
    return columns


def keep(kind: str, partition_id: int, *columns: np.ndarray) -> Block:
    """Create a block addressed to its own partition, to carry state to a later stage."""
    return Block(kind, partition_id, partition_id, pack_columns(*columns))


def partition_into_blocks(
    kind: str, source: int, targets: np.ndarray, *columns: np.ndarray
) -> Iterator[Block]:
    """Partition rows into one block per target, preserving row order within each block."""
    order = _argsort_by_target(targets)
    for start, end in pairwise(run_offsets(run_starts(targets[order]))):
        row_indices = order[start:end]
        yield Block(
            kind,
            source,
            int(targets[row_indices[0]]),
            pack_columns(*(column[row_indices] for column in columns)),
        )


def _argsort_by_target(targets: np.ndarray) -> np.ndarray:
    return np.argsort(_downcast(targets), kind="stable")


def _downcast(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind == "f" or column.min(initial=0) < 0:
        return np.ascontiguousarray(column)
    return column.astype(np.min_scalar_type(int(column.max(initial=0))))


class BlockGroup:
    """The blocks shuffled to a single target partition."""

    def __init__(self, rows: pa.Table):
        self.number: int = rows["target"][0].as_py()
        self._blocks: dict[str, list[Block]] = defaultdict(list)
        for row in sorted(rows.to_pylist(), key=lambda row: row["source"]):
            self._blocks[row["kind"]].append(Block(**row))

    def __contains__(self, kind: str) -> bool:
        return bool(self._blocks[kind])

    def __getitem__(self, kind: str) -> list[np.ndarray]:
        """Return the columns of all blocks of this kind, concatenated in source order."""
        return self.with_sources(kind)[1:]

    def with_sources(self, kind: str) -> list[np.ndarray]:
        """Return the same columns as `self[kind]`, preceded by a column with each row's source."""
        unpacked = [unpack_columns(block.payload) for block in self._blocks[kind]]
        sources = np.repeat(
            [block.source for block in self._blocks[kind]],
            [len(columns[0]) for columns in unpacked],
        )
        return [sources, *map(np.concatenate, zip(*unpacked, strict=True))]

    def replies(self, kind: str, targets: np.ndarray) -> list[np.ndarray]:
        """Return the reply columns for rows sent to `targets`, restored to the original request order."""
        inverse_order = np.empty(len(targets), np.int64)
        inverse_order[_argsort_by_target(targets)] = np.arange(len(targets))
        return [column[inverse_order] for column in self[kind]]


def _blocks_to_table(blocks: Iterable[Block]) -> pa.Table:
    schema = pa.schema(
        zip(
            Block._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.binary()),
            strict=True,
        )
    )
    return pa.Table.from_pylist([block._asdict() for block in blocks], schema)


def map_text_partitions(
    docs: DataFrame,
    partition_bytes: int,
    func: Callable[[int, pa.Table], Iterable[Block]],
) -> DataFrame:
    """Split a table with a `text` column into numbered partitions and checkpoint the blocks `func` returns for each.

    Checkpointing fixes the partition boundaries, so later stages see the same ones even if tasks are retried.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in _coalesce_batches(
            limit_batch_bytes(batches, partition_bytes), partition_bytes // 2
        ):
            yield from _blocks_to_table(
                func(partition["row"][0].as_py(), partition)
            ).to_batches()

    return store(
        docs.withColumn("row", monotonically_increasing_id()).mapInArrow(
            process_batches, _SCHEMA
        )
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= min_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def shuffle_to_rows(
    func: Callable[[BlockGroup], pa.Table], schema: str, *blocks: DataFrame
) -> DataFrame:
    """Group blocks by target, apply `func` to each group and return the resulting rows."""
    return apply_per_group(
        reduce(lambda a, b: a.unionByName(b), blocks),
        ["target"],
        lambda rows: func(BlockGroup(rows)),
        schema,
    )


def shuffle_to_blocks(
    func: Callable[[BlockGroup], Iterable[Block]], *blocks: DataFrame
) -> DataFrame:
    """Group blocks by target, apply `func` to each group and return the resulting blocks."""
    return shuffle_to_rows(
        lambda group: _blocks_to_table(func(group)), _SCHEMA, *blocks
    )


def store(blocks: DataFrame) -> DataFrame:
    """Checkpoint blocks to shared storage, partitioned by `kind` so each kind can be read separately."""
    return checkpoint_to_storage(blocks, "blocks", partition_by="kind")


def filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.filter(col("kind").isin(*kinds))


def plan_partitions(docs: DataFrame, min_bytes: int) -> tuple[int, int]:
    """Return the bytes of `text` per source partition and the number of target partitions of the same size.

    The block count is the number of sources times the number of targets. Partition size therefore grows beyond
    `min_bytes` with the square root of the corpus size, keeping blocks large enough to amortize their overhead.
    """
    total_bytes = docs.selectExpr("coalesce(sum(octet_length(text) + 1L), 0)").first()[
        0
    ]
    partition_bytes = max(min_bytes, math.isqrt(total_bytes * _TEXT_BYTES_PER_BLOCK))
    return partition_bytes, total_bytes // partition_bytes + 1
