"""Write pages to deterministic, byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned by id into shards of equal size. One task writes each shard in order, rolling
over to a new file at a compressed size limit. Each file is written under a temporary name and then renamed
to include its digest, so task retries are idempotent. The manifest is committed last, with a single
rename, and is the only source of truth for readers.
"""

import gzip
import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct

from tickertalk.llm.tables import (
    skew_safe_join,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from tickertalk.llm.warc_records import (
    Capture,
    Page,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)
from tickertalk.operators.ordering import with_preceding_sum
from tickertalk.sources.files import Folder

_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_page_id long, last_page_id long"
_CAPTURE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
    "payload binary"
)
_CAPTURE_ARROW_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.binary(),
)
_HEADER_BYTES = 500
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and record settings for an archive.

    Each shard holds about `shard_bytes` of uncompressed records, or less if needed to reach
    `min_shards`. A file exceeds `file_bytes` only if it holds a single page. Pages have no timestamp, so
    all records use `date`.
    """

    shard_bytes: int = 256 << 20
    min_shards: int = 16
    file_bytes: int = 64 << 20
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write `page_id`, `url` and `html` to a folder with no existing archive, and return the manifest.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Null html is written as an empty payload, and a
    null or empty URL reads back as null. Rows with a null id are dropped, duplicate ids keep the row with
    the greatest html, and other columns are ignored. Empty input produces an empty manifest. Executors
    must be able to access the folder through a PyArrow filesystem.
    """
    folder = Folder(pages.sparkSession, path)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    with (folder / "manifest").staged() as staging_path:
        pages = deduplicate_by_id(
            pages.select(col("page_id").cast("long"), "url", payload),
            "page_id",
            "payload",
            "url",
        )
        sizes = pages.selectExpr(
            "page_id", "url", "length(payload) AS size", "sha2(payload, 256) AS hash"
        )
        sizes = checkpoint_to_storage(sizes, "sizes")
        boundaries = _compute_shard_boundaries(sizes, layout)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="page_id",
            outputCol="shard",
        )

        # Revisit markers are separate rows sorted just before their page, so payloads are shuffled only once.
        sharded = bucketizer.transform(
            pages.unionByName(_find_revisits(sizes, layout), allowMissingColumns=True)
        )
        sharded = sharded.withColumn(
            "shard", col("shard").cast("int") - 1
        ).repartitionById(len(boundaries), "shard")
        ordered = sharded.sortWithinPartitions("page_id", isnull("original"))
        ordered.mapInArrow(
            partial(_write_shards, folder.uri(), layout), _MANIFEST_SCHEMA
        ).write.parquet(staging_path)
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file` with its `bytes`, `sha256`, number of `records`, and first and last page id."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Folder(spark, path) / "manifest").path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the files listed in the manifest into one `Capture` row per page. Corrupt files raise an error."""
    manifest = read_manifest(spark, path)
    read_fn = partial(_read_files, Folder(spark, path).uri())
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_fn, _CAPTURE_SCHEMA
    )


def _compute_shard_boundaries(sizes: DataFrame, layout: ArchiveLayout) -> list[float]:
    """Return each shard's first id, using exact cumulative sizes because sampling depends on input order."""
    weights = sizes.selectExpr("page_id", f"size + {_HEADER_BYTES}L AS weight")
    total_bytes = weights.selectExpr("coalesce(sum(weight), 0)").first()[0]
    shard_bytes = min(layout.shard_bytes, total_bytes // layout.min_shards + 1)
    shards = with_preceding_sum(weights, "page_id", {"before": "weight"}).groupBy(
        expr(f"before div {shard_bytes}")
    )
    return sorted({float(row[1]) for row in shards.min("page_id").collect()}) or [0.0]


def _find_revisits(sizes: DataFrame, layout: ArchiveLayout) -> DataFrame:
    eligible = sizes.filter(col("size") >= layout.revisit_bytes)
    by_hash = eligible.groupBy("hash").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
    )
    duplicates = skew_safe_join(eligible, by_hash.filter("count > 1"), "hash")
    return duplicates.filter("page_id != original.page_id").select(
        "page_id", "original"
    )


def _write_shards(
    uri: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, records in groupby(
        _serialize_records(batches, layout.date), key=lambda record: record[0]
    ):
        for stem, members in groupby(
            _assign_rolling_files(shard, records, layout), key=lambda member: member[0]
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(uri, stem, members, layout.date)]
            )


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the shard, page id and compressed record for each page."""
    original = None
    slices = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for row in chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices):
        if row["original"]:
            original = Page(**row["original"])
        else:
            page = Page(row["page_id"], row["url"])
            yield row["shard"], page.page_id, build_page_record(
                page, row["payload"], original, date
            )
            original = None


def _assign_rolling_files(
    shard: int, records: Iterable[tuple], layout: ArchiveLayout
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the file stem, page id and record for each page in a shard, rolling files at the size limit."""
    file_count, stem, file_size = 0, "", math.inf
    for _, page_id, member in records:
        if file_size + len(member) > layout.file_bytes:
            file_count, stem = file_count + 1, f"pages-{shard:07}-{file_count:05}"
            file_size = len(build_warcinfo_record(stem, layout.date))
        file_size += len(member)
        yield stem, page_id, member


def _write_file(
    uri: str, stem: str, members: Iterable[tuple[str, int, bytes]], date: str
) -> dict:
    """Write and commit one WARC file, and return its manifest entry."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{stem}-{uuid4().hex}.open"
    warcinfo = build_warcinfo_record(stem, date)
    page_ids = []
    digest = hashlib.sha256(warcinfo)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        file_size = stream.write(warcinfo)
        for _, page_id, member in members:
            file_size += stream.write(member)
            digest.update(member)
            page_ids.append(page_id)

    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    if filesystem.get_file_info(f"{folder}/{file_name}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{folder}/{file_name}")
    id_range = {"first_page_id": page_ids[0], "last_page_id": page_ids[-1]}
    return {
        "file": file_name,
        "bytes": file_size,
        "sha256": digest.hexdigest(),
        "records": len(page_ids),
        **id_range,
    }


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    schema = pa.schema(zip(Capture._fields, _CAPTURE_ARROW_TYPES, strict=True))
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        remaining_records = entry["records"]
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", compression=None, buffer_size=1 << 20
        ) as stream:
            for captures in batched(
                read_captures(gzip.GzipFile(fileobj=stream)), _ROWS_PER_BATCH
            ):
                remaining_records -= len(captures)
                yield pa.record_batch(
                    list(map(list, zip(*captures, strict=True))), schema=schema
                )
        if remaining_records:
            raise ValueError(
                f"{entry['file']} does not hold the {entry['records']} records that the manifest lists"
            )
