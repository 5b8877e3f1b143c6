"""Convert pages to WARC records with payload deduplication, and restore them."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    format_string,
    greatest,
    lit,
    lpad,
    map_filter,
    map_from_arrays,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from tillstone.llm.warc.archives import CHUNK_BYTES, format_warc_date
from tillstone.llm.warc.records import (
    CONTENT_LENGTH,
    PAYLOAD_DIGEST,
    RECORD_ID,
    RECORD_TYPE,
)
from tillstone.operators.joins import lookup
from tillstone.sources.scratch import materialize

_PAGE_ID = "Page-ID"
_REFERS_TO = "WARC-Refers-To"
_TARGET_URI = "WARC-Target-URI"
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes the ``response``,
    and the others become ``revisit`` records that reference it and have no payload. Null IDs sort
    first, and null URLs are written as ``about:blank``. Record IDs are derived from the row, so
    duplicate rows produce duplicate records. ``captured_at`` defaults to the current time.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    ).withColumn("record_id", _uuid_urn(to_json(struct("page_id", "url", "content"))))
    size = octet_length("payload")
    candidates = materialize(
        hashed.filter(size >= min_revisit_bytes).drop("payload", "url")
    )
    latest = F.max(struct("page_id", "record_id"))["record_id"]
    originals = candidates.groupBy("content").agg(
        latest.alias("original"), count("*").alias("n")
    )
    duplicates = materialize(originals.filter("n > 1").drop("n"))

    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    records = lookup(
        hashed, duplicates, "content", "left", sample_from=candidates
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "sha1": F.sha1("payload"),
            "http_head": format_string(_HTTP_HEAD, size).cast("binary"),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    # Columns referenced after the explode are copied to every chunk, so don't use the payload there.
    with_headers = records.withColumn(
        "headers", _build_warc_headers(captured_at or datetime.now(UTC))
    )
    chunk = posexplode(_split_payload(col("payload"), chunk_bytes)).alias(
        "chunk_number", "data"
    )
    is_first = col("chunk_number") == 0
    return with_headers.select("record_id", "headers", "http_head", chunk).select(
        "record_id",
        col("chunk_number").cast("long"),
        when(is_first, col("headers")).alias("headers"),
        when(is_first, col("http_head")).alias("http_head"),
        "data",
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunk table read from archives.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read. A
    revisit takes them from its response, identified by ``refers_to`` (page ID) and
    ``payload_record`` (record ID); they are null if that record is missing or has a ``problem``.
    """
    record_id = col("record_id")
    headers = col("headers")
    boundary_chunks = materialize(
        chunks.filter(col("is_last") | headers.isNotNull()).select(
            record_id,
            headers[RECORD_TYPE].alias("record_type"),
            headers[_PAGE_ID].try_cast("long").alias("page_id"),
            nullif(headers[_TARGET_URI], lit(_NO_URL)).alias("url"),
            coalesce(headers[_REFERS_TO], record_id).alias("payload_record"),
            when(
                col("is_last") & col("problem").isNull(),
                struct("running_bytes", "running_digest"),
            ).alias("measured"),
        )
    )
    is_response, is_revisit = (
        col("record_type") == kind for kind in ("response", "revisit")
    )
    payloads = (
        boundary_chunks.groupBy(record_id.alias("payload_record"))
        .agg(
            F.max("measured").alias("measured"),
            F.max("page_id").alias("owner"),
            bool_or(is_response).alias("is_response"),
        )
        .filter("is_response")
    )
    records = boundary_chunks.filter(is_response | is_revisit).drop("measured")
    return lookup(records, payloads, "payload_record", "left").select(
        "page_id",
        col("measured.running_bytes").alias("payload_bytes"),
        col("measured.running_digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("owner")).alias("refers_to"),
        "url",
        record_id,
        "payload_record",
    )


def restore_pages(chunks: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` (null if unreadable) for the ``archived_pages``.

    Unlike the rest of this package, this loads each full payload into a single row.
    """
    stored = materialize(chunks)
    parts = sort_array(collect_set(struct("chunk_number", "data")))["data"]
    html = array_join(parts.cast("array<string>"), "")
    payloads = stored.groupBy(col("record_id").alias("payload_record")).agg(
        html.alias("html")
    )
    pages = lookup(
        materialize(archived_pages(stored)), payloads, "payload_record", "left"
    )
    is_complete = col("payload_digest").isNotNull()
    return pages.select("page_id", "url", when(is_complete, col("html")).alias("html"))


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    """Split the payload into an array of chunks; an empty payload yields one empty chunk."""

    def split_into_chunks(data: Column) -> Column:
        last = greatest(octet_length(data), lit(1))
        starts = sequence(lit(1), last, lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, chunk_bytes))

    # Spark copies a binary column on every access, but does not copy a lambda argument.
    return transform(array(payload), split_into_chunks)[0]


def _build_warc_headers(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    fields = {
        RECORD_TYPE: when(is_revisit, "revisit").otherwise("response"),
        RECORD_ID: col("record_id"),
        "WARC-Date": lit(format_warc_date(captured_at)),
        _TARGET_URI: coalesce("url", lit(_NO_URL)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        _REFERS_TO: col("original"),
        PAYLOAD_DIGEST: concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        _PAGE_ID: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        CONTENT_LENGTH: octet_length("http_head").cast("long")
        + octet_length("payload"),
    }
    values = array(*(value.cast("string") for value in fields.values()))
    return map_filter(
        map_from_arrays(lit(list(fields)), values), lambda _, v: v.isNotNull()
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 base32, mapping each 10 digits to 8 characters."""
    groups = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _uuid_urn(name: Column) -> Column:
    """Build a name-based (version 3) UUID URN for use as a record ID."""
    return regexp_replace(
        md5(name), r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
