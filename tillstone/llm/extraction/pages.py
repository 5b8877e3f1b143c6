"""Text extraction from a DataFrame of web pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    try_parse_url,
)

from tillstone.llm.extraction.rendering import render
from tillstone.llm.extraction.tree import parse
from tillstone.llm.tasks import apply_text_udf

_RENDERED_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages_df: DataFrame, output_col: str = "rendered") -> DataFrame:
    """Add or replace ``output_col``, a struct of the ``title`` and visible ``text`` of ``html``.

    Blocks render on their own lines, with a blank line between paragraphs. List items get bullets
    or numbers, and table cells are padded into columns. Navigation and footers are kept because
    they are visible. Malformed markup is repaired and never raises. Null and empty pages produce
    empty text and a null title. Rows are rendered independently, with no deduplication or shuffle.
    """
    result_type = "struct<title: string, text: string>"
    rendered = apply_text_udf(
        pages_df.sparkSession, _render_batch, result_type, make_valid_utf8("html")
    )
    return pages_df.withColumn(output_col, rendered)


def pages_to_documents(pages_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``source`` (host) and ``n_chars`` for pages with visible text."""
    text = col("rendered.text")
    non_empty_df = extract_text(pages_df.select("page_id", "url", "html")).filter(
        text != ""
    )
    return non_empty_df.select(
        col("page_id").alias("doc_id"),
        text,
        lower(try_parse_url("url", lit("HOST"))).alias("source"),
        length(text).cast("long").alias("n_chars"),
    )


def _render_batch(htmls: pa.Array) -> pa.Array:
    pages = (parse(html or "") for html in htmls.to_pylist())
    return pa.array([(page.title, render(page)) for page in pages], _RENDERED_TYPE)
