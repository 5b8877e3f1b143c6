"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all, trim


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase (Unicode-aware)."""
    return lower(trim(text))


def distinct_words(text: Column) -> Column:
    """Extract the distinct alphanumeric tokens from text in any Unicode script."""
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
