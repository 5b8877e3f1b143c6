"""Tests for sales reports on hand-computed cases and for the jobs that maintain sales tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    assert_matches_sql,
    to_multiset,
    counting_work,
    make_df,
    write_parquet,
)
from tillstone.operators import joins
from tillstone.plans.store import extract, history, loading, queries, reports, sql
from tillstone.plans.store.sales import Sales
from tillstone.session import fallback_settings
from tillstone.sources.database import Database
from tillstone.sources.tables import read_table


def make_sales_df(spark, *lines):
    """Build Sales from (customer ID, name, order ID, amount) tuples, each with a distinct city."""
    columns = ("customer_id", "customer_name", "order_id", "sales")
    rows = [
        {"row_id": row_id, "city": f"Town {row_id}", **dict(zip(columns, line))}
        for row_id, line in enumerate(lines)
    ]
    return Sales.from_extract(make_df(spark, extract.EXTRACT_SCHEMA, rows * 2))


def test_customer_totals_repeat_per_name_without_fan_out_from_addresses_or_duplicates(
    spark,
):
    sales = make_sales_df(
        spark, ("a", "Ann", "1", 1.0), ("a", "Ann", "2", 2.0), ("a", None, "3", 4.0)
    )
    assert to_multiset(reports.customer_totals(sales)) == to_multiset(
        [("a", "Ann", 7.0), ("a", None, 7.0)]
    )


def test_customer_rank_uses_unrounded_totals_with_nulls_last(spark):
    amounts = {"a": 10.001, "b": 10.004, "c": 10.004, "d": None}
    sales = make_sales_df(
        spark, *((key, key, "1", amount) for key, amount in amounts.items())
    )
    assert to_multiset(
        reports.customer_rank(sales).drop("customer_name")
    ) == to_multiset([("b", 10.0, 1), ("c", 10.0, 1), ("a", 10.0, 3), ("d", None, 4)])
    assert [row.customer_id for row in reports.top_customers(sales).collect()] == [
        "a",
        "b",
        "c",
    ]


def test_null_customer_occupies_a_rank_and_ties_are_kept(spark):
    amounts = {None: 9.0, "a": 5.0, "b": 3.0, "c": 3.0, "d": 1.0}
    sales = make_sales_df(
        spark, *((key, key, "1", amount) for key, amount in amounts.items())
    )
    top_ranked = reports.top_ranked(sales).select("customer_id", "sales_rank")
    assert to_multiset(top_ranked) == to_multiset([("a", 2), ("b", 3), ("c", 3)])


def test_two_line_order_counts_as_single_order_but_not_single_line(spark):
    sales = make_sales_df(spark, ("a", "Ann", "1", 3.0), ("a", "Ann", "1", 4.0))
    assert reports.single_line_customers(sales).isEmpty()
    assert to_multiset(reports.single_order_customers(sales)) == to_multiset(
        [("a", "Ann", "1", 2)]
    )
    assert reports.highest_order_value(sales).first().highest_order_value == 4.0
    assert reports.largest_whole_order(sales).first().order_value == 7.0


def test_line_average_and_customer_average_are_different_thresholds(spark):
    sales = make_sales_df(spark, *[("a", "Ann", "1", 1.0)] * 9, ("b", "Bo", "2", 3.0))
    assert [row.customer_id for row in reports.above_line_average(sales).collect()] == [
        "a",
        "b",
    ]
    assert [
        row.customer_id for row in reports.above_average_customers(sales).collect()
    ] == ["a"]


@pytest.mark.parametrize(
    ("query", "sorted_by", "descending"),
    [
        (queries.highest_line, "customer_id", False),
        (queries.above_line_average, "customer_id", False),
        (queries.single_line_customers, "customer_name", False),
        (queries.leaderboard, "sales_rank", False),
        (queries.top_customers, "total_sales", True),
        (queries.bottom_customers, "total_sales", False),
    ],
)
def test_reports_are_sorted(spark, odd_dir, query, sorted_by, descending):
    rows = query(spark, odd_dir).collect()
    values = [row[sorted_by] for row in rows if row[sorted_by] is not None]
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_preview_returns_ten_extract_rows(spark, odd_dir):
    preview_rows = to_multiset(queries.preview(spark, odd_dir))
    assert preview_rows.total() == 10
    assert preview_rows <= to_multiset(
        read_table(spark, odd_dir, "store_raw").drop("loaded_at")
    )


def test_read_extract_normalizes_spreadsheet_style_csv_headers(spark, tmp_path):
    column_names = [name.replace("_", " ").title() for name in extract.COLUMN_TYPES]
    header = (
        ",".join(column_names)
        .replace("Sub Category", "Sub-Category")
        .replace("Id", "ID")
    )
    record = '7,o1,3/9/2024,3/12/2024,Air,c1,"Vale, N",Home,X,Y,Z,01234,E,p1,Tea,Green,Tin,2.5,1,0,1'
    (tmp_path / "sales.csv").write_text(f"{header}\n{record}\n")
    df = extract.read_extract(
        spark, str(tmp_path / "sales.csv"), date_format="M/d/yyyy"
    )
    assert dict(df.dtypes) == extract.COLUMN_TYPES
    row = df.select("row_id", "order_date", "postal_code", "sub_category").first()
    assert tuple(row) == (7, date(2024, 3, 9), 1234, "Green")


def test_csv_directory_with_null_markers_and_multiline_records(spark, tmp_path):
    header = ",".join(["Note", *extract.COLUMN_TYPES])
    record = 'x,7,o1,2024-03-09,NA,Air,c1,#N/A,Home,X,Y,Z,,E,p1,Tea,Green,"Tin,\n1"" ",1.5E7,1,0,-1'
    source = tmp_path / "delivery"
    source.mkdir()
    (source / "a.txt").write_text(f"{header}\n{record}\n{record}\n")
    columns = ["ship_date", "customer_name", "postal_code", "product_name", "sales"]
    expected = to_multiset([(None, None, None, 'Tin,\n1" ', 15e6)] * 2)
    assert (
        to_multiset(extract.read_extract(spark, str(source)).select(columns))
        == expected
    )

    # These records are corrupted on purpose for the test.
    replacements = [
        ("-03-09", "-02-30"),
        ("-03-09", ""),
        (",1,0,", ",1.5,0,"),
        ("x,", ""),
    ]
    corrupt_records = [record.replace(*replacement) for replacement in replacements]
    (source / "b.txt").write_text("\n".join([header, *corrupt_records]))
    with pytest.raises(ValueError, match="unreadable record in .*b.txt"):
        extract.read_extract(spark, str(source))
    for _ in range(2):
        loaded = extract.load_csv_extract(spark, str(source), str(tmp_path / "out"))
    assert to_multiset(loaded.quarantine.select("rejected_text")) == to_multiset(
        zip(corrupt_records)
    )
    assert (
        to_multiset(
            extract.read_extract(spark, f"{tmp_path}/out/extract").select(columns)
        )
        == expected
    )


def make_csv_record(row_id, quantity="1"):
    """Return a synthetic CSV record that spans two lines and has no customer."""
    return f'{row_id},o,2024-03-09,,Air,,NA,Home,X,Y,Z,,E,p,Tea,Green,"Tin,\nred",2,{quantity},0,1'


def test_csv_load_reads_parsed_records_back_only_once(spark, tmp_path):
    valid_records = [make_csv_record(i // 2) for i in range(4000)]
    # These records are corrupted on purpose for the test.
    corrupt_records = [make_csv_record(i, "many") for i in range(20)] * 2
    all_records = list(valid_records)
    for i, record in enumerate(corrupt_records):
        all_records.insert(100 * i, record)
    source = tmp_path / "sales.csv"
    source.write_text("\n".join([",".join(extract.COLUMN_TYPES), *all_records]))

    partition_conf = {"spark.sql.files.maxPartitionBytes": "40000"}
    with fallback_settings(spark, partition_conf), counting_work(spark) as metrics:
        loaded = extract.load_csv_extract(spark, str(source), str(tmp_path / "out"))

    line_count = 2 * len(all_records)
    assert 2 * line_count < metrics.rows_read < 2 * line_count + 1.1 * len(all_records)
    assert to_multiset(loaded.quarantine.select("rejected_text")) == to_multiset(
        zip(corrupt_records)
    )
    ids = loaded.extract.select("row_id", "customer_id")
    assert to_multiset(ids) == to_multiset((i // 2, None) for i in range(4000))


@pytest.mark.parametrize(
    "texts", [[], [make_csv_record(1, "many")]], ids=["no record", "none readable"]
)
def test_csv_load_without_valid_records_writes_empty_table(spark, tmp_path, texts):
    (tmp_path / "sales.csv").write_text(
        "\n".join([",".join(extract.COLUMN_TYPES), *texts])
    )
    loaded = extract.load_csv_extract(spark, f"{tmp_path}/sales.csv", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/extract").columns == list(
        extract.COLUMN_TYPES
    )
    assert loaded.extract.isEmpty()
    assert to_multiset(loaded.quarantine.select("rejected_text")) == to_multiset(
        zip(texts)
    )


def test_late_arriving_order_splits_scd2_version_and_replay_is_idempotent(
    spark, tmp_path
):
    def make_batch(*lines):
        rows = [
            {
                "row_id": row_id,
                "customer_id": "c",
                "order_date": date(2024, 1, day),
                "city": city,
            }
            for row_id, day, city in lines
        ]
        return make_df(spark, extract.EXTRACT_SCHEMA, rows)

    database = Database(spark, str(tmp_path))
    first_batch = make_batch((1, 1, "A"), (2, 9, "A"), (3, 5, "A"))
    late_batch = make_batch((4, 5, None), (1, 1, "A"))
    assert history.merge_history(database, first_batch).count() == 1
    for batch in (late_batch, first_batch):
        versions = history.merge_history(database, batch)
        assert to_multiset(
            versions.select("version_no", "city", "valid_to", "line_count")
        ) == to_multiset(
            [
                (1, "A", date(2024, 1, 5), 1),
                (2, None, date(2024, 1, 9), 2),
                (3, "A", None, 1),
            ]
        )
    join_keys = [("c", date(2024, 1, day)) for day in (1, 4, 5, 5, 30)] + [
        ("c", None),
        ("d", date.max),
    ]
    lines = make_df(spark, "customer_id string, order_date date", join_keys)
    actual = history.join_customer_as_of_order(lines, versions).select(
        *lines.columns, "version_no"
    )
    assert to_multiset(actual) == to_multiset(
        (*key, version) for key, version in zip(join_keys, [1, 1, 2, 2, 3, None, None])
    )


def test_standardize_rejects_missing_and_ambiguous_columns(spark, odd_dir):
    raw = read_table(spark, odd_dir, "store_raw")
    with pytest.raises(ValueError, match="profit"):
        extract.standardize(raw.drop("profit"))
    with pytest.raises(ValueError, match="could be row_id"):
        extract.standardize(raw.withColumn("Row ID", lit(1)))


def make_overlapping_batches(spark, data_dir):
    """Split the extract into three batches, then repeat the first to simulate redelivery."""
    raw = read_table(spark, data_dir, "store_raw")
    return [
        raw.filter(pmod(F.hash(*raw.columns), lit(3)) == bucket)
        for bucket in (2, 0, 1, 2)
    ]


def test_out_of_order_batches_match_full_load(spark, odd_dir, tmp_path):
    database = Database(spark, str(tmp_path))
    for batch in make_overlapping_batches(spark, odd_dir):
        outcome = loading.append_delivery(database, batch)
    assert {row.rows_added for row in outcome.collect()} == {0}
    assert_matches_sql(database.table("orders"), odd_dir, sql.SPLIT_ORDERS)
    assert_matches_sql(database.table("customers"), odd_dir, sql.SPLIT_CUSTOMERS)
    assert_matches_sql(database.table("products"), odd_dir, sql.SPLIT_PRODUCTS)


def test_current_customers_are_independent_of_batch_order(spark, odd_dir, tmp_path):
    database = Database(spark, str(tmp_path))
    for batch in make_overlapping_batches(spark, odd_dir):
        current_customers = loading.merge_current_customers(database, batch)
    assert_matches_sql(current_customers, odd_dir, sql.CURRENT_CUSTOMERS)


def test_run_reports_overwrites_previous_tables_and_reports(
    spark, small_dir, odd_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        reports.run_reports(read_table(spark, data_dir, "store_raw"), str(tmp_path))
    for name in reports.REPORTS:
        statement = getattr(sql, name.removeprefix("store_").upper())
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/reports/{name}"), odd_dir, statement
        )


def assert_reports_match_sql(spark, output_dir, data_dir):
    for name in reports.REPORTS:
        statement = getattr(sql, name.removeprefix("store_").upper())
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/reports/{name}"), data_dir, statement
        )


def test_run_reports_shares_scans_across_reports(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    lines = [
        {
            "row_id": n,
            "customer_id": f"c{n % 50}" if n % 10 else "walk-in",
            "sales": float(n),
        }
        for n in range(4000)
    ]
    write_parquet(tmp_path / "store_raw.parquet", extract.EXTRACT_SCHEMA, lines)
    with counting_work(spark) as metrics:
        reports.run_reports(
            read_table(spark, str(tmp_path), "store_raw"), f"{tmp_path}/out"
        )
    # Three scans split the extract and five read the order lines; the rest is counting and slicing.
    assert 8 * len(lines) < metrics.rows_read < 11 * len(lines)
    assert_reports_match_sql(spark, f"{tmp_path}/out", str(tmp_path))


def test_run_reports_keeps_ties_and_edge_case_lines_for_any_account_size(
    spark, tmp_path, as_if_large
):
    nan = float("nan")
    columns = ("row_id", "customer_id", "customer_name", "order_id", "sales")
    lines = [
        (1, "large", "Ann", "o", 5.0),
        (1, "large", None, "p", 5.0),
        (2, "large", "Ann", "o", nan),
        (3, "large", "Ann", "o", -1.0),
        (None, "large", "Ann", None, None),
        (4, "zero", "Bo", "q", -0.0),
        (5, "zero", "Bo", "r", 0.0),
        (6, "unpriced", "Cy", None, nan),
        (7, None, "Di", "s", 9.0),
        (8, "", "", "", 1.0),
    ]
    rows = [dict(zip(columns, line)) for line in lines] * 2
    write_parquet(tmp_path / "store_raw.parquet", extract.EXTRACT_SCHEMA, rows)
    reports.run_reports(
        read_table(spark, str(tmp_path), "store_raw"), f"{tmp_path}/out"
    )
    assert_reports_match_sql(spark, f"{tmp_path}/out", str(tmp_path))
