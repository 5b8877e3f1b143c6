"""Query tests on sample tables, using reference SQL if available and accuracy checks otherwise."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_matches_sql, records, write_parquet
from tillstone.llm import queries, sql
from tillstone.llm.encoding import Encoder

QUERIES_WITH_SQL = ["contamination", "nearest_vectors", "archive_round_trip"]


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in records(data_dir, table)}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    text_rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    vectors = [
        [0.5, 0.25],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [0.5, 0.25],
        [-0.001, 0.0],
    ]
    embedding_rows = zip(range(0, 600, 50), vectors * 2)
    tables = {
        "documents": ("doc_id bigint, text string", text_rows),
        "benchmark": ("item_id bigint, text string", text_rows),
        "pages": ("page_id bigint, html string, url string", text_rows),
        "embeddings": ("vec_id bigint, embedding array<float>", embedding_rows),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    query = getattr(queries, name)
    reference_sql = getattr(sql, name.upper())
    assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)


def test_toxicity_recall_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(medium_dir, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in [(1, 0.75), (0, 0.95)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    languages = read_column_by_doc_id(medium_dir, "documents", "lang")
    rows = queries.language_mixtures(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_fingerprints_match_reference_simhash_as_16_hex_digits(spark, small_dir):
    texts = read_column_by_doc_id(small_dir, "documents", "text")
    actual = (
        queries.near_duplicates(spark, small_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert dict(actual) == {
        i: f"{reference_simhash(text) % 2**64:016x}" for i, text in texts.items()
    }


def test_page_texts_exclude_markup_and_scripts(spark, small_dir):
    texts = [row.text for row in queries.page_texts(spark, small_dir).collect()]
    assert len(texts) == len(records(small_dir, "pages"))
    assert not any(
        "</" in text or "track(" in text or "margin:" in text for text in texts
    )


def test_secret_counts_and_digests_match_spans(spark, medium_dir):
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("tagged")
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(base_spans.count, ["assign", "access", "hex"]))


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        'é😀 Token = "made-up-1"': "assign:3:21",
        f"AKIA{'MADEUP00' * 2} my_api_key:{'c0ffee' * 4}": "access:0:20,assign:24:56,hex:32:56",
        "password = short": "",
        None: "",
    }
    write_parquet(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string",
        enumerate(expected),
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, base_spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(span for span in row.spans.split(",") if "tagged" not in span)
            == base_spans
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(base_spans.count, ["assign", "access", "hex"]))


def test_token_histogram_reports_totals_for_every_context_limit(spark, tmp_path):
    texts = ["one two", "one two", "one two three four five"]
    lengths = [2, 2, 5]
    write_parquet(
        tmp_path / "documents.parquet", "doc_id bigint, text string", enumerate(texts)
    )
    rows = queries.token_histogram(spark, str(tmp_path)).orderBy("length").collect()
    assert [row.length for row in rows] == list(range(6))
    for limit, row in enumerate(rows):
        kept_tokens = sum(min(length, limit) for length in lengths)
        assert (row.context_limit, row.documents) == (limit, lengths.count(limit))
        assert (row.kept_tokens, row.lost_tokens, row.total_tokens) == (
            kept_tokens,
            9 - kept_tokens,
            9,
        )
        assert row.quantile == sum(length <= limit for length in lengths) / 3


def test_checksums_and_token_totals_match_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_str(Encoder.from_file().definition)
    texts = read_column_by_doc_id(small_dir, "documents", "text")
    token_ids = {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_ids)
        )
    total = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total
    assert len({piece.sequence_id for piece in pieces}) == -(-total // 2048)
    assert queries.token_histogram(
        spark, small_dir
    ).first().total_tokens == total - len(token_ids)
