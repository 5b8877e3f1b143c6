"""Lossless parsing of CSV files with a header row.

Fields are comma-delimited. Quoted fields may contain commas, line breaks and doubled quotes.
Backslashes are literal and whitespace is preserved. Reading takes two steps so that malformed
records can still be reported: ``csv_records`` splits the files into raw records, and this module
parses each record independently.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillstone.functions.columns import (
    all_of,
    column,
    prevent_filter_pushdown,
    is_floating,
    quoted,
)
from tillstone.sources.csv_records import FILE_NAME, RECORD_NO, RECORD_TEXT, CsvFiles
from tillstone.sources.scratch import materialize

REJECTED_TEXT = "rejected_text"

# Null markers used by spreadsheet and DataFrame exports. Empty fields are also treated as null.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Narrowest type first. Spark's casts alone would also accept "1e3", "+4" and " 7 ".
_NUMERIC_PATTERNS = {"bigint": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}

_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Matches a field and its comma directly after the previous match. Stops at malformed quoting.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_COLUMN_NAME_PATTERN = r'"?[\p{L}_][\p{L}\p{N}_ ./-]*+"?'

_EXTRA_RECORDS = 200
_FIELDS = "_fields"
_IS_COMPLETE = "_is_whole"

# Converts a field's text to a typed value, or to null if it cannot be parsed.
Conversion = Callable[[Column], Column]


def read_header(files: CsvFiles) -> str:
    """Return the header shared by all files. Raise ValueError if it is missing or inconsistent."""
    headers = sorted(files.first_records)[:2]
    if len(headers) != 1:
        raise ValueError(
            f"the CSV files must start with one and the same header, found {headers}"
        )
    return headers[0]


def find_header(records: DataFrame) -> str | None:
    """Detect the header in unordered records, or return None if there is none.

    A candidate has two or more distinct column names, none of them a number or a null marker.
    The candidate with the most columns is chosen, with ties broken by how many files contain it.
    """
    text = col(RECORD_TEXT)
    names = split(replace(text, lit('"')), ",")
    has_valid_names = size(array_except(names, lit(list(NULL_MARKERS)))) == size(names)
    candidates = records.filter(
        text.rlike(rf"\A{_COLUMN_NAME_PATTERN}(?:,{_COLUMN_NAME_PATTERN})++\z")
        & has_valid_names
    )
    file_counts = candidates.select(text, FILE_NAME).distinct().groupBy(text).count()
    header_row = file_counts.orderBy(size(names).desc(), desc("count"), text).first()
    return header_row and header_row[RECORD_TEXT]


def column_names(header: str) -> list[str]:
    """Parse the column names from a header record."""
    return next(csv.reader([header]))


def parse_records(
    records: DataFrame,
    schema: StructType,
    header: str | None = None,
    keep: Sequence[str] = (),
    conversions: Mapping[str, Conversion] | None = None,
) -> DataFrame:
    """Parse each data record into a row of ``keep`` columns, typed values and ``rejected_text``.

    Records with the wrong field count, malformed quoting or a failed cast get null values, with
    their raw text in ``rejected_text``. Header records are skipped wherever they appear.
    ``conversions`` overrides the default cast for the given data types.
    """

    def convert(text: Column, data_type: str) -> Column:
        converter = (conversions or {}).get(data_type)
        return converter(text) if converter else _cast_field(text, data_type)

    tokenized = _split_fields(records, header or ",".join(schema.names))
    field_texts = [_get_field(index) for index in range(len(schema))]
    typed = tokenized.select(
        "*",
        *(
            convert(text, field.dataType.simpleString()).alias(f"_value{index}")
            for index, (text, field) in enumerate(zip(field_texts, schema))
        ),
    )
    values = [col(f"_value{index}") for index in range(len(schema))]
    valid_condition = col(_IS_COMPLETE) & all_of(
        value.isNotNull() | text.isNull()
        for text, value, field in zip(field_texts, values, schema)
        if not isinstance(field.dataType, StringType)
    )
    is_valid = col("_readable")
    return typed.withColumn(
        "_readable", prevent_filter_pushdown(valid_condition)
    ).select(
        *keep,
        *(
            when(is_valid, value).alias(name)
            for value, name in zip(values, schema.names)
        ),
        when(~is_valid, col(RECORD_TEXT)).alias(REJECTED_TEXT),
    )


def parse_files(
    files: CsvFiles,
    schema: StructType,
    keep: Sequence[str] = (FILE_NAME, RECORD_NO),
    conversions: Mapping[str, Conversion] | None = None,
) -> DataFrame:
    """Apply ``parse_records`` to all records in CSV files with a header row.

    Only the parsed result is materialized, with rejected and valid records in separate partitions.
    """
    header = read_header(files)
    return files.records(
        lambda records, extra_cols: parse_records(
            records, schema, header, [*keep, *extra_cols], conversions
        ),
        rare=col(REJECTED_TEXT).isNotNull(),
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that were not rejected."""
    return parsed.filter(col(REJECTED_TEXT).isNull()).drop(REJECTED_TEXT)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the ``file_name`` and raw ``rejected_text`` of each rejected record."""
    # Unlike ``dropna``, this filter is pushed down to the Parquet reader.
    return parsed.filter(col(REJECTED_TEXT).isNotNull()).select(
        FILE_NAME, REJECTED_TEXT
    )


def parse_head_and_tail(records: DataFrame, schema: StructType, n: int) -> DataFrame:
    """Return at least the first ``n`` and last ``n`` valid rows, with their ``record_no``.

    Parsing is expensive, so only the head and tail are parsed at first. If they contain too few
    valid rows, all records are parsed.
    """

    def parse_valid_rows(df: DataFrame) -> DataFrame:
        return get_valid_rows(parse_records(df, schema, keep=[RECORD_NO]))

    record_no = col(RECORD_NO)
    record_numbers = records.select(record_no)
    limit = n + _EXTRA_RECORDS
    head_end = (
        record_numbers.orderBy(record_no).limit(limit).agg(F.max(record_no)).first()[0]
    )
    tail_start = (
        record_numbers.orderBy(record_no.desc())
        .limit(limit)
        .agg(F.min(record_no))
        .first()[0]
    )
    in_head = record_no <= lit(head_end)
    in_tail = record_no >= lit(tail_start)
    head_and_tail = materialize(parse_valid_rows(records.filter(in_head | in_tail)))
    has_enough = (
        min(head_and_tail.agg(count_if(in_head), count_if(in_tail)).first()) >= n
    )
    return head_and_tail if has_enough else parse_valid_rows(records)


def infer_columns(records: DataFrame, header: str) -> DataFrame:
    """Infer each column's narrowest type and count its nulls in a single pass over all records.

    Null markers do not affect the inferred type, but any other non-numeric value makes the column
    a string. Records with the wrong field count are ignored.
    """

    def profile_column(index: int, name: str) -> Column:
        text = _get_field(index)
        data_type = when(count(text) == 0, "string")
        for numeric_type in _NUMERIC_PATTERNS:
            all_castable = count(_cast_field(text, numeric_type)) == count(text)
            data_type = data_type.when(all_castable, numeric_type)
        return struct(
            lit(index + 1).alias("column_no"),
            lit(name).alias("column_name"),
            data_type.otherwise("string").alias("data_type"),
            (count("*") - count(text)).alias("missing_count"),
        )

    profiles = array(
        *(profile_column(*entry) for entry in enumerate(column_names(header)))
    )
    complete_records = _split_fields(records, header).filter(_IS_COMPLETE)
    return complete_records.agg(profiles.alias("columns")).select(inline("columns"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header row via ``parse_records``, inferring the schema if omitted."""
    files = CsvFiles(spark, path, multiline)
    header = read_header(files)
    if schema is None:
        records = files.records()
        columns = infer_columns(records, header).collect()
        ddl = ", ".join(f"{quoted(row.column_name)} {row.data_type}" for row in columns)
        return parse_records(
            records, StructType.fromDDL(ddl), header, (FILE_NAME, RECORD_NO)
        )
    if schema.names != column_names(header):
        raise ValueError(
            f"the header {header!r} does not name the columns {schema.names}"
        )
    return parse_files(files, schema)


def write_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write CSV files with a header row, overwriting ``output_dir``, and read them back."""
    formatted = df.select(
        *(_expand_scientific_notation(field).alias(field.name) for field in df.schema)
    )
    formatted.write.options(**_DIALECT).csv(
        output_dir,
        mode="overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    reader = df.sparkSession.read.options(**_DIALECT)
    return reader.csv(output_dir, schema=df.schema, header=True, multiLine=True)


def _split_fields(records: DataFrame, header: str) -> DataFrame:
    """Split data records into fields and flag well-formed records with the expected field count.

    Fields are unquoted, and empty fields and null markers are converted to null.
    """
    null_literals = ", ".join(
        f"""'{marker}', '"{marker}"'""" for marker in ("", *NULL_MARKERS)
    )
    unquote_sql = f"""transform(_written, field -> CASE
        WHEN field IN ({null_literals}) THEN NULL
        WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
        ELSE field END)"""
    text = col(RECORD_TEXT)
    raw_fields = col("_written")
    matches = regexp_extract_all(concat(text, lit(",")), lit(_NEXT_FIELD_PATTERN))
    is_full_match = octet_length(concat_ws(",", raw_fields)) == octet_length(text)
    return (
        records.filter(text != header)
        .withColumn("_written", prevent_filter_pushdown(matches))
        .withColumn(
            _IS_COMPLETE,
            (size(raw_fields) == len(column_names(header))) & is_full_match,
        )
        .withColumn(_FIELDS, prevent_filter_pushdown(expr(unquote_sql)))
    )


def _get_field(index: int) -> Column:
    return expr(f"get({_FIELDS}, {index})")


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if its text is invalid for that type."""
    value = text.try_cast(data_type)
    if data_type == "double":
        value = when(F.abs(value) < float("inf"), value)
    if data_type in _NUMERIC_PATTERNS:
        value = when(text.rlike(_NUMERIC_PATTERNS[data_type]), value)
    return value


def _expand_scientific_notation(field: StructField) -> Column:
    """Format values like 1.5E7 as 15000000.0 when lossless, so the output can be read back."""
    value = column(field.name)
    if not is_floating(field):
        return value
    text = value.cast("string")
    decimal_value = value.try_cast("decimal(38,20)")
    decimal_text = regexp_replace(decimal_value.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return when(
        text.contains("E") & (decimal_value.cast(field.dataType) == value), decimal_text
    ).otherwise(text)
