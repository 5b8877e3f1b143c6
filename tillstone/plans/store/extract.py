"""Read the denormalized sales extract (one row per raw order line) and split it into three tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    to_date,
    try_to_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstone.functions.columns import column, quoted
from tillstone.functions.money import to_decimal, shown
from tillstone.operators.cleaning import require_columns
from tillstone.operators.combining import union_by_name
from tillstone.sources import csv, files
from tillstone.sources.csv_records import FILE_NAME, CsvFiles
from tillstone.sources.tables import overwrite

LOADED_AT = "loaded_at"

# The columns of the extract in source order.
COLUMN_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "int",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
}

# The columns that each table takes from the extract. The first is its id, which need not be unique.
TABLE_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
    "orders": (
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "product_id",
        "sales",
        "quantity",
        "discount",
        "profit",
    ),
    "products": ("product_id", "product_name", "category", "sub_category"),
}
_COLUMN_RENAMES = {"row_id": "id"}
_KNOWN_TYPES = {**COLUMN_TYPES, LOADED_AT: "timestamp_ntz"}
# Accepted number and date formats in CSV. Spark's casts alone are too permissive.
_CSV_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

EXTRACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
)


class CsvLoadResult(NamedTuple):
    """The valid and quarantined records of a CSV load, read back from their output directories."""

    extract: DataFrame
    quarantine: DataFrame


def standardize(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Rename and cast columns to the extract schema, keeping ``loaded_at`` if present.

    Headers such as ``Row ID`` or ``Sub-Category`` are recognised. ``date_format`` is the Spark
    pattern for date strings not in yyyy-MM-dd format. A value that cannot be cast raises an
    error instead of becoming null.
    """
    headers = _resolve_headers(raw.columns)

    def cast_column(name: str) -> Column:
        value = column(headers[name])
        data_type = _KNOWN_TYPES[name]
        if date_format and data_type == "date":
            return to_date(value, date_format).alias(name)
        return value.cast(data_type).alias(name)

    return raw.select(*(cast_column(name) for name in _KNOWN_TYPES if name in headers))


def with_load_time(extract: DataFrame) -> DataFrame:
    """Add a null ``loaded_at`` column if the extract does not have one."""
    if LOADED_AT in extract.columns:
        return extract
    return extract.withColumn(LOADED_AT, lit(None).cast(_KNOWN_TYPES[LOADED_AT]))


def read_extract(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read and standardize a file or directory of Parquet or CSV with headers, with any extension.

    A malformed CSV record raises an error, since reports would otherwise silently omit it.
    ``load_csv_extract`` quarantines such records instead.
    """
    if files.is_parquet(spark, path):
        return standardize(spark.read.parquet(path), date_format)
    parsed = _parse_csv(spark, path, date_format)
    if rejected_record := csv.get_rejected_records(parsed).first():
        raise ValueError("unreadable record in {}: {!r:.200}".format(*rejected_record))
    return standardize(parsed)


def load_csv_extract(
    spark: SparkSession, source: str, output: str, date_format: str | None = None
) -> CsvLoadResult:
    """Load CSV files with headers into the typed table ``output/extract``, overwriting prior output.

    Missing-value markers become null, and quoted fields may contain line breaks. A record with the
    wrong number of fields, or with a number or date that is present but invalid, is written to
    ``output/quarantine`` with its file name and raw text.
    """
    parsed = _parse_csv(spark, source, date_format)
    return CsvLoadResult(
        overwrite(standardize(csv.get_valid_rows(parsed)), f"{output}/extract"),
        overwrite(csv.get_rejected_records(parsed), f"{output}/quarantine"),
    )


def table_schema(table: str) -> StructType:
    """Return the schema of ``customers``, ``orders`` or ``products``."""
    columns = (
        f"{_COLUMN_RENAMES.get(name, name)} {COLUMN_TYPES[name]}"
        for name in TABLE_COLUMNS[table]
    )
    return StructType.fromDDL(", ".join(columns))


def project(extract: DataFrame, table: str) -> DataFrame:
    """Select one table's columns from the extract without deduplicating."""
    return extract.select(*TABLE_COLUMNS[table]).withColumnsRenamed(_COLUMN_RENAMES)


def split(extract: DataFrame, table: str) -> DataFrame:
    """Return the distinct rows of ``customers``, ``orders`` (order lines) or ``products``."""
    return project(extract, table).distinct()


def preview(extract: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows of the extract."""
    return extract.select(*COLUMN_TYPES).limit(n)


def audit_join_fan_out(extract: DataFrame) -> DataFrame:
    """Report duplicate customer and product join keys and the extra rows a direct join would add.

    The fan-out is calculated from row counts, without running the inflated join.
    """
    dimensions = {
        table: TABLE_COLUMNS[table][:2] for table in ("customers", "products")
    }
    duplicate_keys = union_by_name(
        split(extract, table)
        .groupBy(col(key).alias("key_value"), name)
        .count()
        .groupBy(lit(table).alias("table_name"), "key_value")
        .agg(F.sum("count").alias("table_rows"), count("*").alias("name_count"))
        .filter(col("table_rows") > 1)
        for table, (key, name) in dimensions.items()
    )
    line_counts = (
        split(extract, "orders")
        .select(*(col(key).alias(table) for table, (key, _) in dimensions.items()))
        .unpivot([], list(dimensions), "table_name", "key_value")
        .groupBy("table_name", "key_value")
        .agg(count("*").alias("line_count"))
    )
    surplus_rows = col("line_count") * (col("table_rows") - 1)
    audit_df = duplicate_keys.join(line_counts, ["table_name", "key_value"])
    return audit_df.withColumn("surplus_rows", surplus_rows)


def find_corrected_lines(extract: DataFrame) -> DataFrame:
    """Find row ids with multiple versions and the amount by which they overstate sales.

    ``split`` keeps every version, so the reports sum all of them. ``surplus_sales`` is the total
    of all versions except the most recently loaded one. Ties on load time are broken by the
    largest amount.
    """
    versions = (
        extract.dropna(subset="row_id")
        .groupBy(*TABLE_COLUMNS["orders"])
        .agg(F.max(LOADED_AT).alias(LOADED_AT))
        .select(
            "row_id", LOADED_AT, zeroifnull(to_decimal(col("sales"))).alias("amount")
        )
    )
    latest_amount = F.max(struct(LOADED_AT, "amount"))["amount"]
    surplus_sales = shown(F.sum("amount") - latest_amount).alias("surplus_sales")
    per_line = versions.groupBy("row_id").agg(
        count("*").alias("versions"), surplus_sales
    )
    return per_line.filter(col("versions") > 1)


def _parse_csv(spark: SparkSession, path: str, date_format: str | None) -> DataFrame:
    """Parse CSV files with ``parse_files``, mapping headers to canonical column names."""

    def parse_value(text: Column, data_type: str) -> Column:
        if date_format and data_type == "date":
            return try_to_date(text, date_format)
        value = when(
            text.rlike(rf"\A{_CSV_TYPE_PATTERNS[data_type]}\z"),
            text.try_cast(data_type),
        )
        return (
            when(F.abs(value) < float("inf"), value) if data_type == "double" else value
        )

    csv_files = CsvFiles(spark, path)
    headers = csv.column_names(csv.read_header(csv_files))
    name_by_header = {
        header: name for name, header in _resolve_headers(headers).items()
    }
    names = [
        name_by_header.get(header, f"other {index}")
        for index, header in enumerate(headers)
    ]
    schema_ddl = ", ".join(
        f"{quoted(name)} {_KNOWN_TYPES.get(name, 'string')}" for name in names
    )
    parsers = {
        data_type: partial(parse_value, data_type=data_type)
        for data_type in _CSV_TYPE_PATTERNS
    }
    return csv.parse_files(
        csv_files, StructType.fromDDL(schema_ddl), [FILE_NAME], parsers
    )


def _resolve_headers(headers: Iterable[str]) -> dict[str, str]:
    """Map column names to source headers; raise on an ambiguous or missing required column."""
    canonical_names = {_normalize_header(name): name for name in _KNOWN_TYPES}
    header_by_name: dict[str, str] = {}
    for header in headers:
        if (name := canonical_names.get(_normalize_header(header))) in header_by_name:
            raise ValueError(
                f"both {header_by_name[name]!r} and {header!r} could be {name}"
            )
        if name:
            header_by_name[name] = header
    require_columns(header_by_name, COLUMN_TYPES)
    return header_by_name


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]+", "", header.lower())
