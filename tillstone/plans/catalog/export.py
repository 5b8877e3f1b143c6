"""Batch job that cleans a directory of scraped CSV files and exports the result as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from tillstone.functions.columns import column
from tillstone.operators.cleaning import require_columns
from tillstone.operators.combining import union_by_name
from tillstone.operators.profiling import null_counts
from tillstone.plans.catalog.listings import (
    DROPPED_COLUMNS,
    FILL_VALUES,
    LISTING_SCHEMA,
    cleaned,
)
from tillstone.sources import csv
from tillstone.sources.csv_records import FILE_NAME, CsvFiles
from tillstone.sources.tables import overwrite


class ScrapedFiles(NamedTuple):
    """The header and the parsed, materialized records of a set of CSV files."""

    header: str
    parsed: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        multiline: bool = True,
        keep: Sequence[str] = (),
    ) -> ScrapedFiles:
        """Read and parse the files, raising an error if a column required for cleaning is missing."""
        files = CsvFiles(spark, source, multiline)
        header = csv.read_header(files)
        schema = _build_schema(csv.column_names(header))
        return cls(header, csv.parse_files(files, schema, [FILE_NAME, *keep]))

    def listings(self) -> DataFrame:
        """Return the valid records as typed rows, including duplicates."""
        return csv.get_valid_rows(self.parsed).select(
            *map(column, csv.column_names(self.header))
        )


class CatalogExport(NamedTuple):
    """The job's three outputs, read back from their directories."""

    listings: DataFrame
    quarantine: DataFrame
    profile: DataFrame


def export_clean_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    quantity: int = 1,
    multiline: bool = True,
) -> CatalogExport:
    """Clean the CSV files at ``source`` and overwrite three directories under ``output``.

    ``listings`` holds the cleaned catalog as CSV with a header, ``quarantine`` the malformed
    records with their source file and raw text, and ``profile`` the shape and null counts before
    and after cleaning. Nothing is overwritten if a column required for cleaning is missing.
    """
    return write_cleaned(ScrapedFiles.read(spark, source, multiline), output, quantity)


def write_cleaned(
    scraped: ScrapedFiles, output: str, quantity: int = 1
) -> CatalogExport:
    """Write the three outputs of ``export_clean_catalog`` from already parsed files."""
    quarantine_df = overwrite(
        csv.get_rejected_records(scraped.parsed), f"{output}/quarantine"
    )
    raw_df = scraped.listings()
    cleaned_df = csv.write_csv(cleaned(raw_df, quantity), f"{output}/listings")
    profile_df = union_by_name(
        null_counts(df).withColumn("stage", lit(stage))
        for stage, df in {"raw": raw_df, "cleaned": cleaned_df}.items()
    )
    return CatalogExport(
        cleaned_df, quarantine_df, overwrite(profile_df, f"{output}/profile")
    )


def _build_schema(column_names: list[str]) -> StructType:
    """Build the schema in the files' column order; undeclared columns default to string."""
    require_columns(column_names, [*FILL_VALUES, *DROPPED_COLUMNS, "final_price"])
    declared = {field.name: field for field in StructType.fromDDL(LISTING_SCHEMA)}
    return StructType(
        [declared.get(name, StructField(name, StringType())) for name in column_names]
    )
