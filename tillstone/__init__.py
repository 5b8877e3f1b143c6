"""Retail data jobs on Apache Spark: catalog cleaning, order management and sales analysis."""

__version__ = "0.1.0"
