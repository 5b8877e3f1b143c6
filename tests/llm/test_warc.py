"""Round-trip tests for WARC archives. The corrupt archives are synthetic test data."""

from __future__ import annotations

import gzip
import io
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from itertools import chain
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, write_parquet
from tillstone.llm.warc.archives import (
    sort_chunks_by_record,
    read_archives,
    write_archives,
)
from tillstone.llm.warc.pages import archived_pages, pages_to_chunks, restore_pages
from tillstone.llm.warc.records import (
    Chunk,
    CorruptRecordError,
    read_records,
    write_record,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
LONG_PAYLOAD = "é東😀" * 20_000
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
ROWS = [
    (1, "http://example.com/1", "same"),
    (7, "http://example.com/7", "same"),
    (None, "http://example.com/é", "same"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/4", LONG_PAYLOAD),
    (5, "http://example.com/5", LONG_PAYLOAD),
    *[(6, "http://example.com/6", WARC_LIKE_PAYLOAD)] * 2,
]


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def summary(refers_to: dict) -> list[tuple]:
    payloads = ((page_id, (html or "").encode()) for page_id, _, html in ROWS)
    return [
        (
            i,
            len(data),
            digest(data),
            "revisit" if i in refers_to else "response",
            refers_to.get(i),
        )
        for i, data in payloads
    ]


def make_warc_record(record_id: str, block: bytes, *extra_headers: str) -> bytes:
    headers = [
        f"warc-record-id: <{record_id}>",
        f"CONTENT-LENGTH: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("web archives"))
    pages = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, ROWS)).coalesce(2)
    write_archives(pages_to_chunks(pages, chunk_bytes=1000), output_dir)
    return output_dir


def test_deduplicates_payloads_keeping_max_page_id(spark, folder):
    result_df = archived_pages(read_archives(spark, folder, chunk_bytes=777))
    assert to_multiset(result_df.select(SUMMARY_COLUMNS)) == to_multiset(
        summary({1: 7, None: 7, 2: 3, 4: 5})
    )


def test_round_trip_preserves_pages(spark, folder, as_if_large):
    restored_df = restore_pages(read_archives(spark, folder, chunk_bytes=5000))
    assert to_multiset(restored_df) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )


def test_large_page_is_not_copied_per_chunk(spark, tmp_path):
    html = "é東😀 " * 2_400_000
    pages = spark.read.parquet(
        write_parquet(tmp_path / "pages", PAGE_SCHEMA, [(1, None, html)])
    )
    write_archives(pages_to_chunks(pages, chunk_bytes=4096), str(tmp_path / "archives"))
    restored_df = restore_pages(
        read_archives(spark, str(tmp_path / "archives"), chunk_bytes=4096)
    )
    assert to_multiset(restored_df.select(F.sha1("html"))) == to_multiset(
        [(sha1(html.encode()).hexdigest(),)]
    )


def test_each_chunk_has_running_digest(spark, folder):
    chunks = read_archives(spark, folder, chunk_bytes=50_000).filter(
        "running_bytes >= 50000"
    )
    result_df = chunks.select(
        "chunk_number", "running_bytes", "running_digest", "is_last"
    )
    payload = LONG_PAYLOAD.encode()
    end_offsets = [50_000, 100_000, 150_000, 180_000]
    expected = [
        (n, end, digest(payload[:end]), end == 180_000)
        for n, end in enumerate(end_offsets)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_each_record_is_one_well_formed_gzip_member(folder):
    record_types = []
    for path in Path(folder).iterdir():
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                version == "WARC/1.1"
                and {"WARC-Record-ID", "WARC-Date"} <= headers.keys()
            )
            assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            record_types.append(headers["WARC-Type"])
    assert (
        record_types[0],
        record_types.count("response"),
        record_types.count("revisit"),
    ) == ("warcinfo", 5, 4)


def test_small_payloads_are_not_deduplicated_and_files_roll_over(
    spark, tmp_path, as_if_large
):
    chunks = pages_to_chunks(make_df(spark, PAGE_SCHEMA, ROWS), min_revisit_bytes=5)
    manifest_df = write_archives(chunks, str(tmp_path), archive_bytes=1)
    assert [row.records for row in manifest_df.collect()] == [1] * len(ROWS)
    result_df = archived_pages(read_archives(spark, str(tmp_path)))
    assert to_multiset(result_df.select(SUMMARY_COLUMNS)) == to_multiset(
        summary({4: 5})
    )


def test_shuffled_chunks_can_be_sorted_and_rewritten(spark, folder, tmp_path):
    shuffled_df = read_archives(spark, folder, chunk_bytes=999).repartition(
        5, F.hash("data")
    )
    write_archives(sort_chunks_by_record(shuffled_df), str(tmp_path))
    result_df = archived_pages(read_archives(spark, str(tmp_path)))
    assert to_multiset(result_df.select(SUMMARY_COLUMNS)) == to_multiset(
        set(summary({1: 7, None: 7, 2: 3, 4: 5}))
    )


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    pages = make_df(
        spark, PAGE_SCHEMA, [(1, "http://example.com/\r\nWARC-Type: revisit", "x")]
    )
    write_archives(pages_to_chunks(pages), str(tmp_path))
    page = archived_pages(read_archives(spark, str(tmp_path))).first()
    assert page.record_type == "response"
    assert page.url == "http://example.com/%0D%0AWARC-Type: revisit"


def test_reports_corrupt_records_and_skips_in_progress_files(spark, tmp_path):
    valid_record = make_warc_record("good", b"fine")
    bad_digest_record = make_warc_record(
        "forged", b"x", f"WARC-Payload-Digest: sha1:{digest(b'y')}"
    )
    (tmp_path / "a.warc").write_bytes(
        bad_digest_record + valid_record + make_warc_record("cut", b"0123456789")[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    (tmp_path / "c.warc.gz.open").write_bytes(gzip.compress(valid_record))
    chunks = read_archives(spark, str(tmp_path))
    assert to_multiset(
        chunks.select("record_id", substring_index("problem", ":", 1))
    ) == to_multiset(
        [
            ("<forged>", "digest mismatch"),
            ("<good>", None),
            ("<cut>", "unreadable"),
            ("<good>", None),
            (None, "unreadable"),
        ]
    )


@pytest.mark.parametrize("numbers", [[0, 2], [0], [1, 0]])
def test_write_record_rejects_missing_or_out_of_order_chunks(numbers):
    chunks = (
        Chunk("<a>", n, None if n else {"Content-Length": "2"}, None, b"x")
        for n in numbers
    )
    with pytest.raises(CorruptRecordError):
        write_record(io.BytesIO(), chunks, 1)


def test_large_record_is_streamed_with_bounded_memory():
    chunk_data, num_chunks = bytes(1 << 16), 1024
    first_chunk = Chunk(
        "<a>",
        0,
        {"Content-Length": str(num_chunks * len(chunk_data))},
        None,
        chunk_data,
    )
    archive = io.BytesIO()
    tracemalloc.start()
    remaining_chunks = (
        Chunk("<a>", n, None, None, chunk_data) for n in range(1, num_chunks)
    )
    write_record(archive, chain([first_chunk], remaining_chunks), 6)
    archive.seek(0)
    sizes = [
        chunk.running_bytes
        for chunk in read_records(gzip.open(archive), len(chunk_data))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(sizes), sizes[-1]) == (num_chunks, 64 << 20)
    assert peak_bytes < 2 << 20


def test_empty_input_writes_no_archives(spark, tmp_path):
    output_dir = str(tmp_path / "none")
    assert (
        write_archives(
            pages_to_chunks(make_df(spark, PAGE_SCHEMA, [])), output_dir
        ).count()
        == 0
    )
    assert archived_pages(read_archives(spark, output_dir)).count() == 0
