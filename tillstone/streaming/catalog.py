"""Streaming job that cleans and deduplicates catalog listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstone.plans.catalog.listings import filled, with_total_amount
from tillstone.streaming.runtime import deduplicate_stream, start


def cleaned_stream(arrivals: DataFrame, quantity: int = 1) -> DataFrame:
    """Fill missing values, deduplicate the listings and add ``total_amount``."""
    return with_total_amount(deduplicate_stream(filled(arrivals)), quantity)


def clean_listings(
    arrivals: DataFrame, output: str, quantity: int = 1, every: str | None = None
) -> StreamingQuery:
    """Append each new cleaned listing to the Parquet table ``output/listings``, exactly once."""
    writer = cleaned_stream(arrivals, quantity).writeStream.format("parquet")
    writer = writer.option("path", f"{output}/listings")
    return start(arrivals.sparkSession, writer, f"{output}/checkpoint", every)
