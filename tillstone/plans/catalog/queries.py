"""Entry points that run the catalog jobs with default parameters on a data directory.

``catalog_raw`` holds typed listings, and ``catalog_csv`` the records of CSV files with headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone.operators.profiling import distinct_profile
from tillstone.plans.catalog import learning, listings
from tillstone.sources import csv
from tillstone.sources.csv_records import RECORD_NO
from tillstone.sources.tables import read_table


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_raw")


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_csv")


def _listing_schema() -> StructType:
    return StructType.fromDDL(listings.LISTING_SCHEMA)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV data records into typed rows, keeping the raw text of malformed records."""
    return csv.parse_records(_read_csv_records(spark, data_dir), _listing_schema())


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's name and type, and count its missing values.

    Falls back to the listing schema's column names only if the records have no header.
    """
    records_df = _read_csv_records(spark, data_dir)
    return csv.infer_columns(
        records_df, csv.find_header(records_df) or ",".join(_listing_schema().names)
    )


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` valid CSV records."""
    head_tail_df = csv.parse_head_and_tail(
        _read_csv_records(spark, data_dir), _listing_schema(), n
    )
    return listings.head_and_tail(head_tail_df, [RECORD_NO], n)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated listings with missing values filled and ``total_amount`` added."""
    return listings.cleaned(_read_raw_listings(spark, data_dir))


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns before cleaning and after deduplication."""
    return listings.shape_report(_read_raw_listings(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after filling."""
    return listings.null_report(_read_raw_listings(spark, data_dir))


def high_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings discounted by more than 80 percent."""
    return listings.filter_high_discount(_read_raw_listings(spark, data_dir))


def high_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings rated above 4."""
    return listings.filter_high_rating(_read_raw_listings(spark, data_dir))


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices and discount of every listing."""
    return listings.price_list(_read_raw_listings(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products listed more than once, with their row counts before and after cleaning."""
    return listings.duplicate_report(_read_raw_listings(spark, data_dir))


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's non-missing value count and approximate distinct count."""
    profile_df = distinct_profile(_read_raw_listings(spark, data_dir))
    return profile_df.select("column_name", "value_count", "approx_distinct")


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every listing with a title, training on other products' titles."""
    return learning.predict_categories(_read_raw_listings(spark, data_dir))


def learn_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every listing, training on other products' ratings."""
    return learning.predict_ratings(_read_raw_listings(spark, data_dir))
