"""Exploratory analysis of a directory of scraped CSV files, with one output directory per report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstone.operators.profiling import counts_and_id_sums, head, tail
from tillstone.plans.catalog import listings
from tillstone.plans.catalog.export import ScrapedFiles, write_cleaned
from tillstone.sources import csv
from tillstone.sources.csv_records import FILE_NAME, RECORD_NO, RECORD_TEXT
from tillstone.sources.tables import write_reports

_SOURCE_ORDER = (FILE_NAME, RECORD_NO)
_CLEAN_EXPORT = "catalog_clean_export"


@dataclass(frozen=True)
class ExplorationParameters:
    """Head/tail row count, discount and rating thresholds, and quantity for ``total_amount``."""

    rows: int = 5
    discount_above: float = 80.0
    rating_above: float = 4.0
    quantity: int = 1


DEFAULT_PARAMETERS = ExplorationParameters()


def run_reports(
    spark: SparkSession,
    source: str,
    output: str,
    params: ExplorationParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Overwrite nine reports under ``output`` and return each one's row count and product id sum.

    Files are read in filename order. The ``catalog_clean_export`` report contains the cleaned CSV
    and the quarantined malformed records; the other reports' filters do not apply to it.
    """
    scraped = ScrapedFiles.read(spark, source, keep=[RECORD_NO, RECORD_TEXT])
    valid_df = csv.get_valid_rows(scraped.parsed).drop(RECORD_TEXT)
    raw_df = scraped.listings()
    report_builders = {
        "catalog_head": lambda: head(valid_df, _SOURCE_ORDER, params.rows),
        "catalog_tail": lambda: tail(valid_df, _SOURCE_ORDER, params.rows),
        "catalog_infer_schema": lambda: csv.infer_columns(
            scraped.parsed, scraped.header
        ),
        "catalog_shape": lambda: listings.shape_report(raw_df),
        "catalog_null_report": lambda: listings.null_report(raw_df),
        "catalog_high_discount": lambda: listings.filter_high_discount(
            raw_df, params.discount_above
        ),
        "catalog_high_rating": lambda: listings.filter_high_rating(
            raw_df, params.rating_above
        ),
        "catalog_price_list": lambda: listings.price_list(raw_df),
    }
    reports = write_reports(spark, report_builders, output)
    export = write_cleaned(scraped, f"{output}/{_CLEAN_EXPORT}", params.quantity)
    id_tables = {
        name: report.select("product_id" if "product_id" in report.columns else lit(0))
        for name, report in {**reports, _CLEAN_EXPORT: export.listings}.items()
    }
    return counts_and_id_sums(id_tables, "report")
