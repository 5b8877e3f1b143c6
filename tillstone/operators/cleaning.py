"""Clean raw tables. Referencing a missing column raises an error instead of being a silent no-op."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from tillstone.functions.missing import FillValue, fill_if_missing


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def fill_missing(df: DataFrame, defaults: Mapping[str, FillValue]) -> DataFrame:
    """Fill null and NaN with per-column defaults; in all other columns, convert NaN to null."""
    require_columns(df.columns, defaults)
    return df.select(
        *(
            fill_if_missing(field, defaults.get(field.name)).alias(field.name)
            for field in df.schema
        )
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns, all of which must exist."""
    require_columns(df.columns, names)
    return df.drop(*names)
