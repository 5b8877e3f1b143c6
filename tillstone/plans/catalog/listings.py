"""Cleaning transformations and data quality reports for scraped listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tillstone.functions.columns import column, fingerprint
from tillstone.functions.missing import fill_if_missing
from tillstone.operators.cleaning import drop_columns, fill_missing, require_columns
from tillstone.operators.combining import union_by_name
from tillstone.operators.profiling import describe_columns, head, missing_count, tail

LISTING_SCHEMA = """
    product_id bigint, title string, product_description string, category string,
    rating double, ratings_count bigint, initial_price double, discount double,
    final_price double, seller_name string, seller_information string, variations string,
    what_customers_said string, videos string
"""

# Defaults for missing values. Ratings are not filled, because any default would be misleading.
FILL_VALUES = {
    "discount": 0,
    "what_customers_said": "No Review",
    "seller_information": "Not Available",
    "variations": "No Variations",
    "seller_name": "Unknown Seller",
}
DROPPED_COLUMNS = ("videos",)


def filled(raw_df: DataFrame) -> DataFrame:
    """Fill missing values with defaults and drop ``videos``. Other columns pass through."""
    return drop_columns(fill_missing(raw_df, FILL_VALUES), *DROPPED_COLUMNS)


def with_total_amount(listings_df: DataFrame, quantity: int = 1) -> DataFrame:
    """Add the price of ``quantity`` units. Listings have no quantity column, so it defaults to 1."""
    price = col("final_price")
    return listings_df.withColumn(
        "total_amount", price if quantity == 1 else price * quantity
    )


def cleaned(raw_df: DataFrame, quantity: int = 1) -> DataFrame:
    """Fill missing values, deduplicate the listings and add ``total_amount``.

    Deduplication runs after filling, so rows that differ only in ``videos``, or in a default
    value versus a null, count as duplicates.
    """
    return with_total_amount(filled(raw_df).distinct(), quantity)


def filter_high_discount(raw_df: DataFrame, threshold: float = 80) -> DataFrame:
    """Return the filled listings with a discount strictly above ``threshold`` percent."""
    return _fill_and_filter_above(raw_df, "discount", threshold)


def filter_high_rating(raw_df: DataFrame, threshold: float = 4) -> DataFrame:
    """Return the filled listings with a rating strictly above ``threshold``."""
    return _fill_and_filter_above(raw_df, "rating", threshold)


def price_list(raw_df: DataFrame) -> DataFrame:
    """Return each listing's price before and after its discount."""
    return filled(raw_df).select(
        "product_id", "title", "category", "initial_price", "discount", "final_price"
    )


def null_report(raw_df: DataFrame) -> DataFrame:
    """Count missing values per column before and after filling, in a single scan."""
    require_columns(raw_df.columns, [*FILL_VALUES, *DROPPED_COLUMNS])

    def count_nulls_after_fill(field: StructField) -> Column:
        if field.name in DROPPED_COLUMNS:
            return lit(None).cast("bigint")
        return count_if(fill_if_missing(field, FILL_VALUES.get(field.name)).isNull())

    return describe_columns(
        raw_df, nulls_before=missing_count, nulls_after=count_nulls_after_fill
    )


def shape_report(raw_df: DataFrame) -> DataFrame:
    """Count rows and columns at the ``raw`` and ``deduplicated`` stages, in a single scan."""

    def build_stage_stats(name: str, n_rows: Column, df: DataFrame) -> Column:
        n_columns = lit(len(df.columns)).alias("n_columns")
        return struct(lit(name).alias("stage"), n_rows.alias("n_rows"), n_columns)

    filled_df = filled(raw_df)
    counts_df = filled_df.groupBy(fingerprint(filled_df.schema)).count()
    stages = array(
        build_stage_stats("raw", zeroifnull(F.sum("count")), raw_df),
        build_stage_stats("deduplicated", count("*"), filled_df),
    )
    return counts_df.agg(stages.alias("stages")).select(inline("stages"))


def duplicate_report(raw_df: DataFrame) -> DataFrame:
    """Return raw, distinct and cleaned row counts for products listed more than once.

    Rows are reduced to two fingerprints before any shuffle: one of the filled listing, and one
    of the information lost in filling, namely the dropped columns and the null mask.
    """
    null_mask = array(*(column(name).isNull() for name in FILL_VALUES))
    filled_df = filled(
        fill_missing(raw_df, {}).withColumn(
            "_erased", struct(null_mask, *DROPPED_COLUMNS)
        )
    )
    *listing_fields, erased_field = filled_df.schema
    return (
        filled_df.groupBy(
            "product_id",
            fingerprint(listing_fields).alias("listing"),
            fingerprint([erased_field]),
        )
        .count()
        .groupBy("product_id", "listing")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .groupBy("product_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum("variants").alias("distinct_rows"),
            count("*").alias("clean_rows"),
        )
        .filter(col("raw_rows") > 1)
    )


def head_and_tail(
    listings_df: DataFrame, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` listings, with ``edge`` (head or tail) and 1-based ``place``."""
    column_names = [
        *order_by,
        *(name for name in listings_df.columns if name not in order_by),
    ]

    def add_row_numbers(edge: str, df: DataFrame) -> DataFrame:
        sorted_rows = sort_array(collect_list(struct(*map(column, column_names))))
        indexed_df = df.agg(sorted_rows.alias("rows")).select(posexplode("rows"))
        return indexed_df.select(
            lit(edge).alias("edge"), (col("pos") + 1).alias("place"), "col.*"
        )

    subsets = {
        "head": head(listings_df, order_by, n),
        "tail": tail(listings_df, order_by, n),
    }
    return union_by_name(add_row_numbers(edge, df) for edge, df in subsets.items())


def _fill_and_filter_above(
    raw_df: DataFrame, column_name: str, limit: float
) -> DataFrame:
    value = col(column_name)
    # The predicate on the filled value cannot be pushed down; this looser one on the raw value can.
    candidates_df = raw_df.filter((value > limit) | value.isNull())
    return filled(candidates_df).filter(value > limit)
