"""Date expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date falls in the given calendar year.

    A range predicate is pushed down to the Parquet reader, which can skip other years' row
    groups; ``year(date_col) = 2024`` would require a full scan.
    """
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def strict_date_sql(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date in years 1000 to 9999, yielding null otherwise.

    A plain cast would also accept "2025", "2025-7-1" and "2025-07-01 or so".
    """
    matches_format = rf"{expr} RLIKE r'\A[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}\z'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS date) END"
