"""Tests for reading and writing CSV files. Malformed records are corrupted deliberately."""

from __future__ import annotations

import csv as plain_csv
from random import Random

import pytest
from pyspark.sql.types import StructType

from tests.odd_tables import CSV_HEADER
from tests.support import to_multiset, make_df
from tillstone.plans.catalog.export import export_clean_catalog
from tillstone.session import fallback_settings
from tillstone.sources import csv
from tillstone.sources.csv_records import FILE_NAME, RECORD_NO

CSV_FRAGMENTS = [
    "a",
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\\",
    "#",
    "é",
    "\t",
    "'",
    "\0",
]


def generate_edge_case_rows(count):
    rng = Random(0)
    return [
        (i, *("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 5))) for _ in "ab"))
        for i in range(count)
    ]


def values(parsed):
    return parsed.drop(FILE_NAME, RECORD_NO)


@pytest.mark.parametrize("quoting", [plain_csv.QUOTE_MINIMAL, plain_csv.QUOTE_ALL])
def test_reads_stdlib_csv_output_losslessly(spark, tmp_path, quoting):
    rows = generate_edge_case_rows(2000)
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        plain_csv.writer(file, quoting=quoting).writerows([("n", "a", "b"), *rows])
    parsed = values(csv.read_csv(spark, str(tmp_path)))
    assert parsed.columns == ["n", "a", "b", csv.REJECTED_TEXT]
    assert to_multiset(parsed) == to_multiset((*row, None) for row in rows)


def test_single_line_mode_splits_file_and_preserves_order(spark, tmp_path):
    lines = ["n,t", *(f'{number},"a, b"' for number in range(3000))]
    (tmp_path / "in.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        parsed = csv.read_csv(spark, str(tmp_path), multiline=False)
    assert len(parsed.inputFiles()) > 5
    assert [row.n for row in parsed.orderBy(RECORD_NO).collect()] == list(range(3000))


def test_strings_round_trip(spark, tmp_path):
    rows = [*generate_edge_case_rows(2000), (-1, None, "long " * 20_000)]
    written = csv.write_csv(
        make_df(spark, "n int, a string, b string", rows), str(tmp_path / "out")
    )
    assert to_multiset(written) == to_multiset(rows)


def test_numbers_round_trip(spark, tmp_path):
    rows = list(enumerate([15_000_000.0, 123456789.125, 0.0001, -2.5, None]))
    csv.write_csv(make_df(spark, "n bigint, x double", rows), str(tmp_path / "out"))
    assert to_multiset(
        values(csv.get_valid_rows(csv.read_csv(spark, str(tmp_path / "out"))))
    ) == to_multiset(rows)


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = ["whole,real,word,none", "1,2,3,NA", "#N/A,2.5,x,", "null,NaN,4,None"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    df = values(csv.get_valid_rows(csv.read_csv(spark, str(tmp_path))))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert to_multiset(df) == to_multiset(
        [(1, 2.0, "3", None), (None, 2.5, "x", None), (None, None, "4", None)]
    )


def test_malformed_records_preserve_raw_text(spark, tmp_path):
    malformed = ['"one","a\nb"', "1,a,extra", "stray", '" 1",a', "1e3,a"]
    (tmp_path / "in.csv").write_text("\n".join(["n,t", *malformed, "2, NA "]))
    parsed = values(
        csv.read_csv(spark, str(tmp_path), StructType.fromDDL("n double, t string"))
    )
    assert to_multiset(parsed) == to_multiset(
        [(2.0, " NA ", None), *((None, None, text) for text in malformed)]
    )


def test_malformed_record_does_not_affect_next_record(spark):
    texts = ['1,"never closed', "2,b", "3,c" + chr(0xFFFF) + "9,z", "4,d", "", "5,e"]
    records = make_df(spark, "record_text string", zip(texts)).coalesce(1)
    parsed = csv.parse_records(
        records, StructType.fromDDL("n bigint, t string")
    ).collect()
    assert [tuple(row) for row in parsed[1::2]] == [
        (2, "b", None),
        (4, "d", None),
        (5, "e", None),
    ]


def test_head_and_tail_scan_past_malformed_records(spark):
    texts = ["stray"] * 500 + [f"{number},a" for number in range(500)]
    records = make_df(spark, "record_no bigint, record_text string", enumerate(texts))
    head_and_tail = csv.parse_head_and_tail(
        records, StructType.fromDDL("n bigint, t string"), 2
    )
    assert {0, 1, 498, 499} <= {row.n for row in head_and_tail.collect()}


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="same header"):
        csv.read_csv(spark, str(tmp_path))


def test_export_quarantines_raw_records_and_preserves_special_characters(
    spark, tmp_path
):
    malformed = [
        ",".join(["x"] * 21_000),
        '"stray, text"',
        '""',
        "1,fine" + "," * 13 + '"open',
    ]
    titles = ["Mug \uffff 2", "\ufeffCup"]
    listings = [
        f"{number},{title},,,,,,,10,,,,," for number, title in enumerate(titles)
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join([CSV_HEADER, *malformed, *listings]), encoding="utf-8"
    )
    result = export_clean_catalog(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
    )
    assert to_multiset(result.quarantine.select(csv.REJECTED_TEXT)) == to_multiset(
        zip(malformed)
    )
    assert to_multiset(result.listings.select("product_id", "title")) == to_multiset(
        enumerate(titles)
    )


@pytest.mark.parametrize(
    ("texts", "header"),
    [
        (["1,kite,red", "NA,kite,red,big", 'sku,"Long Name",colour', "stray, text"], 2),
        (["1,kite,red", "stray", "kite,kite"], None),
    ],
)
def test_detects_header_from_content(spark, texts, header):
    records = make_df(
        spark, "file_name string, record_text string", (("a", text) for text in texts)
    )
    assert csv.find_header(records) == (header and texts[header])
