"""Ingestion, profiling, cleaning and imputation of scraped product listings."""
