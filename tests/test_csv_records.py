"""Tests that CSV record splitting is independent of task count. Malformed records are synthetic."""

from __future__ import annotations

import gzip
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tillstone.session import fallback_settings
from tillstone.sources.csv_records import FILE_NAME, RECORD_NO, CsvFiles

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def generate_edge_case_records(count):
    rng = Random(0)
    fragments = ["a", "é", ",", '""', "\n", "\r\n", "\n\n", " "]
    fields = (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(count)
    )
    return [f'{number},"{text}",x' for number, text in enumerate(fields)]


def cut(
    spark, directory, texts, line_end="\n", settings=SMALL_PARTITION_CONF, **options
):
    """Write ``texts`` to a CSV, read it alongside a small gzip file, and return its rows in order."""
    (directory / "large.csv").write_text(
        line_end.join(texts), encoding="utf-8-sig", newline=""
    )
    (directory / "small.csv.gz").write_bytes(gzip.compress(b'\r\n1,"a\nb",x\n'))
    with fallback_settings(spark, settings):
        files = CsvFiles(spark, str(directory), **options)
        records = files.records(
            lambda df, _: df.withColumn("task", spark_partition_id())
        )
    *rows, gzip_row = sorted(
        records.collect(), key=lambda row: (row[FILE_NAME], row[RECORD_NO])
    )
    assert gzip_row.record_text == '1,"a\nb",x'
    assert gzip_row.record_text in files.first_records
    assert len({row[RECORD_NO] for row in rows}) == len(rows)
    return rows


def get_record_texts(rows):
    return [row.record_text for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n\n"])
def test_reassembles_records_spanning_blocks(spark, tmp_path, line_end):
    texts = generate_edge_case_records(2000)
    rows = cut(spark, tmp_path, texts, line_end)
    assert get_record_texts(rows) == texts
    assert len({row.task for row in rows}) > 20


@pytest.mark.parametrize(
    "settings", [SMALL_PARTITION_CONF, {}], ids=["many tasks", "one task"]
)
def test_irregular_records_do_not_affect_other_records(spark, tmp_path, settings):
    texts = generate_edge_case_records(400)
    edge_cases = [
        ['7,a 31" strap,x'],
        ['7,"closed" early",x'],
        ['"stray, text"', '""'],
        ['7,"' + "longer than a block\n" * 200 + '",x'],
        ['7,"two\nlines",31" strap'],
        ['7,"never closed,x', *["8,plain,x"] * 300, '9,"sound\nagain",x'],
    ]
    for index, records in enumerate(edge_cases):
        texts[350 - 50 * index : 350 - 50 * index] = records
    assert get_record_texts(cut(spark, tmp_path, texts, settings=settings)) == texts


def test_unterminated_quote_does_not_merge_remaining_records(spark, tmp_path):
    texts = [
        "n,t",
        '0,"never closed',
        *(f"{number},plain" for number in range(1, 1000)),
    ]
    assert get_record_texts(cut(spark, tmp_path, texts)) == texts


@pytest.mark.parametrize("limit", [40, 10**6])
def test_random_input_splits_identically_for_one_or_many_blocks(spark, tmp_path, limit):
    content = "".join(
        Random(1).choices(['"', '"', ",", ",", "\n", "\r\n", "abc"], k=6000)
    )
    multi_block, single_block = (
        get_record_texts(
            cut(spark, tmp_path, [content], settings=settings, max_record_bytes=limit)
        )
        for settings in (SMALL_PARTITION_CONF, {})
    )
    assert multi_block == single_block
    assert "".join("".join(multi_block).split()) == "".join(content.split())
    assert max(len(text) for text in multi_block if "\n" in text) < limit


def test_reads_multiline_header_and_rejects_changed_block_boundaries(spark, tmp_path):
    header = 'n,"two\r\nlines",x'
    (tmp_path / "in.csv").write_text(
        "\r\n".join([header, *generate_edge_case_records(200)]), newline=""
    )
    with fallback_settings(spark, SMALL_PARTITION_CONF):
        files = CsvFiles(spark, str(tmp_path))
    assert files.first_records == {header}
    with pytest.raises(PySparkException, match="no longer split into the blocks"):
        files.records()
