"""Test WARC round trips, format compliance, determinism, retries and corruption detection."""

import base64
import gzip
import hashlib
import zlib
from email import message_from_bytes
from pathlib import Path

import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support.tables import assert_same_rows, create_df
from tickertalk.llm.warc import ArchiveLayout, read_archive, write_archive

LAYOUT = ArchiveLayout(min_shards=3, file_bytes=6000)
# Includes a synthetic URL and payload that mimic WARC records to test record framing.
PAGES = [
    *(
        (seed, f"https://example.org/{seed}", prose(seed % 40, 300))
        for seed in range(60)
    ),
    *((100 + i, f"https://example.org/a{i}", "é" * 500) for i in range(3)),
    *((110 + i, f"https://example.org/b{i}", "x" * 999) for i in range(2)),
    (-7, None, None),
    (120, "https://example.org/é 1\r\nWARC-Type: revisit", ""),
    (
        121,
        "https://example.org/framing",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
    ),
    (2**62, "https://example.org/long", prose(1, 30_000)),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archive(
        create_pages_df(
            spark, [*PAGES, PAGES[0], (None, "https://example.org/", "no id")]
        ),
        str(archive_dir),
        LAYOUT,
    )
    return archive_dir


def test_round_trip_returns_all_pages_with_large_duplicates_as_revisits(spark, archive):
    max_id_by_html = {html: page_id for page_id, _, html in sorted(PAGES)}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1000 and max_id_by_html[html] != page_id
        record = (
            ("revisit", max_id_by_html[html], None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    captures_df = read_archive(spark, str(archive))
    assert_same_rows(captures_df.drop("url"), expected)
    urls = dict(captures_df.select("page_id", "url").collect())
    assert (urls[-7], urls[120]) == (
        None,
        "https://example.org/é%201%0D%0AWARC-Type:%20revisit",
    )


def test_files_are_sorted_rolled_by_size_and_contain_valid_gzip_members(archive):
    records = []
    for data in read_archive_files(archive).values():
        file_size, file_records = len(data), []
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, block = (
                decompressor.decompress(data)
                .removeprefix(b"WARC/1.1\r\n")
                .partition(b"\r\n\r\n")
            )
            data, fields = decompressor.unused_data, message_from_bytes(header)
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert (
                fields["WARC-Block-Digest"]
                == f"sha1:{base64.b32encode(hashlib.sha1(block[:-4]).digest()).decode()}"
            )
            file_records.append(fields)
        assert file_records[0]["WARC-Type"] == "warcinfo" and (
            file_size <= LAYOUT.file_bytes or len(file_records) == 2
        )
        records += file_records[1:]
    assert len(read_archive_files(archive)) > 6 and not list(archive.glob("*.open"))
    assert [int(fields["Page-ID"]) for fields in records] == sorted(
        page[0] for page in PAGES
    )
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in records
        if fields["WARC-Type"] == "response"
    }
    assert {fields["WARC-Refers-To"] for fields in records} - response_ids == {None}


def test_output_is_identical_with_reordered_input_and_files_from_failed_task(
    spark, archive, tmp_path
):
    name, data = next(iter(read_archive_files(archive).items()))
    (tmp_path / name).write_bytes(data)
    (tmp_path / "_pages-unfinished.open").write_bytes(data[:50])
    manifest_df = write_archive(
        create_pages_df(spark, PAGES[::-1]).repartition(5), str(tmp_path), LAYOUT
    )
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in read_archive_files(archive).items()
    ]
    assert_same_rows(manifest_df.select("file", "bytes", "sha256"), expected)

    # Deliberately corrupt a file to check that the reader rejects it.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"200 OK", b"404 NO"))
    )
    with pytest.raises(Exception, match="damaged record"):
        read_archive(spark, str(tmp_path)).collect()


def test_refuses_to_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, PAGES[:1]), str(archive))


def test_empty_input(spark, tmp_path):
    assert write_archive(create_pages_df(spark, []), f"{tmp_path}/new").collect() == []
    assert read_archive(spark, f"{tmp_path}/new").collect() == []
