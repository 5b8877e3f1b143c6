"""Tests for the catalog export, approximate profiling and model predictions."""

from __future__ import annotations

import math
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, lit, when

from tests.odd_tables import CSV_HEADER
from tests.support import to_multiset, make_df, records
from tillstone.plans.catalog import learning, listings, queries
from tillstone.plans.catalog.export import export_clean_catalog
from tillstone.sources.tables import read_table

# Synthetic listings: three variants of one mug, a hat, and two deliberately malformed records.
MUG_RECORDS = [
    '1,"Mug, ""tall""",,mugs,4.5,3,10,,10,,,,,a.mp4',
    '1,"Mug, ""tall""",NA,mugs,4.50,3,10.00,0,10,Unknown Seller,,,,b.mp4',
    '"1","Mug, ""tall""",,mugs,4.5,3,10,,10,,,,No Review,',
]
HAT_RECORD = '2, Hat ,"S\\M\nL",hats,,,20,50,,Felt & Co,Unit 1,[],fine,'
MALFORMED_RECORDS = ["3,Lamp", '4,"Rug",,rugs,4,1,9,0,on request,,,,,']


def write_files(directory, header, *contents):
    directory.mkdir()
    for index, lines in enumerate(contents):
        (directory / f"{index}.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(directory)


def test_export_fills_nulls_deduplicates_and_quarantines_malformed_records(
    spark, tmp_path
):
    source = write_files(
        tmp_path / "in",
        CSV_HEADER,
        [*MUG_RECORDS[:2], *MALFORMED_RECORDS],
        [HAT_RECORD, MUG_RECORDS[2]],
    )
    result = export_clean_catalog(spark, source, str(tmp_path / "out"), quantity=2)

    placeholders = ("Unknown Seller", "Not Available", "No Variations", "No Review")
    hat_text_fields = ("Felt & Co", "Unit 1", "[]", "fine")
    assert to_multiset(result.listings) == to_multiset(
        [
            (
                1,
                'Mug, "tall"',
                None,
                "mugs",
                4.5,
                3,
                10.0,
                0.0,
                10.0,
                *placeholders,
                20.0,
            ),
            (
                2,
                " Hat ",
                "S\\M\nL",
                "hats",
                None,
                None,
                20.0,
                50.0,
                None,
                *hat_text_fields,
                None,
            ),
        ]
    )
    assert (
        sorted(row.rejected_text for row in result.quarantine.collect())
        == MALFORMED_RECORDS
    )
    discount_profile = result.profile.filter("column_name = 'discount'")
    assert to_multiset(
        discount_profile.select("stage", "n_rows", "n_columns", "null_count")
    ) == to_multiset([("raw", 4, 14, 2), ("cleaned", 2, 14, 0)])


def test_export_overwrites_output_and_preserves_extra_columns(spark, tmp_path):
    output = str(tmp_path / "out")
    export_clean_catalog(
        spark, write_files(tmp_path / "old", CSV_HEADER, MUG_RECORDS), output
    )
    source = write_files(tmp_path / "new", f"shelf,{CSV_HEADER}", [f"007,{HAT_RECORD}"])
    result = export_clean_catalog(spark, source, output)
    assert to_multiset(result.listings.select("shelf", "product_id")) == to_multiset(
        [("007", 2)]
    )


def test_export_fails_before_writing_if_required_column_is_missing(spark, tmp_path):
    source = write_files(tmp_path / "in", CSV_HEADER.removesuffix(",videos"), [])
    with pytest.raises(ValueError, match="videos"):
        export_clean_catalog(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_string_price_is_copied_to_total_amount(spark):
    raw_df = make_df(spark, listings.LISTING_SCHEMA, [{}]).withColumn(
        "final_price", lit("ask")
    )
    assert listings.cleaned(raw_df).first().total_amount == "ask"


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_profile_reports_value_counts_and_approximate_distinct_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = records(data_dir, "catalog_raw")
    profile = queries.approximate_profile(spark, data_dir).collect()
    assert len(profile) == 14
    for name, value_count, approx_distinct in profile:
        values = [
            row[name]
            for row in rows
            if row[name] is not None and row[name] == row[name]
        ]
        assert value_count == len(values)
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_category_predictions_are_accurate_on_held_out_products(spark, medium_dir):
    rows = (
        queries.learn_category(spark, medium_dir)
        .dropna(subset=["title", "category"])
        .collect()
    )
    assert fmean(row.category == row.predicted_category for row in rows) > 0.85


def test_rating_predictions_beat_mean_baseline_on_held_out_products(spark, medium_dir):
    rows = (
        queries.learn_rating(spark, medium_dir)
        .filter("rating BETWEEN 1 AND 5")
        .collect()
    )
    rmse = math.sqrt(fmean((row.rating - row.predicted_rating) ** 2 for row in rows))
    assert rmse < 0.85 * pstdev(row.rating for row in rows)


@pytest.mark.parametrize("product_id", [1, None])
@pytest.mark.parametrize(
    ("predict", "label", "other_value"),
    [
        (learning.predict_categories, "category", "boats"),
        (learning.predict_ratings, "rating", 1.5),
    ],
)
def test_predictions_have_no_label_leakage(
    spark, odd_dir, predict, label, other_value, product_id
):
    raw_df = read_table(spark, odd_dir, "catalog_raw")
    is_target = col("product_id").eqNullSafe(product_id)
    relabelled_df = raw_df.withColumn(
        label, when(is_target, other_value).otherwise(col(label))
    )
    before, after = (
        to_multiset(predict(df).filter(is_target).drop(label))
        for df in (raw_df, relabelled_df)
    )
    assert before and before == after


def test_edge_case_listings_are_preserved_and_get_predictions(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "catalog_raw")
    categories = learning.predict_categories(raw_df).collect()
    assert to_multiset(row[:3] for row in categories) == to_multiset(
        raw_df.select("product_id", "title", "category")
    )
    assert all(
        (row.title is None) == (row.predicted_category is None) for row in categories
    )
    ratings = learning.predict_ratings(raw_df).collect()
    assert len(ratings) == len(categories)
    assert all(
        1 <= row.predicted_rating <= 5 and row.rating == row.rating for row in ratings
    )


def test_two_products_in_one_fold_are_classified_from_each_other(spark):
    rows = [(None, "Mug", None, "mugs"), (2, "Hat", None, "hats")]
    result_df = learning.predict_categories(
        make_df(spark, listings.LISTING_SCHEMA, rows), folds=1
    )
    predicted = dict(result_df.select("title", "predicted_category").collect())
    assert predicted == {"Mug": "hats", "Hat": "mugs"}


def test_predictions_without_training_data(spark):
    listing = {"product_id": 1, "title": "Mug", "category": "mugs", "rating": 5.0}
    raw_df = make_df(spark, listings.LISTING_SCHEMA, [listing])
    assert learning.predict_categories(raw_df).first().predicted_category is None
    assert learning.predict_ratings(raw_df).first().predicted_rating == 3.0
    assert learning.predict_ratings(raw_df.limit(0)).isEmpty()
