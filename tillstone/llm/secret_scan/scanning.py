"""Scan a corpus for secrets and redact them."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from tillstone.llm.secret_scan.examples import generate_synthetic_examples
from tillstone.llm.secret_scan.patterns import Span, find_pattern_spans
from tillstone.llm.secret_scan.tagger import TAGGED, SecretTagger
from tillstone.llm.tasks import apply_text_udf
from tillstone.sources.scratch import unique_name

PLACEHOLDER = "[SECRET]"
_PASSAGE_LENGTH = 400
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_secret_tagger(
    docs: DataFrame, max_passages: int = 1000, examples: int = 6000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on ``examples`` samples made by injecting secrets into passages of ``text``.

    Up to ``max_passages`` 400-character passages are sampled by document hash, so the result does
    not depend on partitioning. An empty corpus still produces a tagger. Use ``SecretTagger.fit``
    to train on hand-labelled examples.
    """
    texts_df = docs.filter(col("text") != "").select(
        "text", xxhash64("text").alias("draw")
    )
    sample_keys_df = (
        texts_df.select("draw").distinct().orderBy("draw").limit(max_passages)
    )
    max_offset = greatest(F.length("text") - _PASSAGE_LENGTH, lit(0))
    start = (1 + pmod("draw", max_offset + 1)).cast("int")
    passage = make_valid_utf8(substring("text", start, _PASSAGE_LENGTH))
    sampled_rows = (
        texts_df.join(broadcast(sample_keys_df), "draw")
        .select(passage)
        .distinct()
        .collect()
    )
    passages = sorted(row[0] for row in sampled_rows)
    return SecretTagger.fit(
        generate_synthetic_examples(passages, examples, seed), seed=seed
    )


def find_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``output_col`` with the secret spans found in the full ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. The ``assign``,
    ``access`` and ``hex`` kinds are pattern matches and may overlap; ``tagged`` spans are additional
    tagger detections. Spans are sorted by start, then by kind as listed. Null and empty texts get an
    empty list. Rows are scanned independently, with no deduplication or shuffle.

    An ``assign`` span covers only the value, or starts at the key name with ``whole_matches``.
    """
    result_type = "array<struct<kind: string, start: long, end: long>>"
    scan = partial(_scan_to_arrow, tagger=tagger, whole_matches=whole_matches)
    spans = apply_text_udf(
        docs.sparkSession, scan, result_type, make_valid_utf8("text")
    )
    return docs.withColumn(output_col, spans)


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans of ``text`` that ``find_secrets`` detects with ``placeholder``.

    If an ``n_chars`` column exists, it is recomputed for redacted rows. Rows without secrets,
    including those with null text, are returned unchanged.
    """
    redacted_col = unique_name("redacted")
    redact = partial(_redact_texts, tagger=tagger, placeholder=placeholder)
    redacted_text = apply_text_udf(
        docs.sparkSession, redact, "string", make_valid_utf8("text")
    )
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return (
        docs.withColumn(redacted_col, redacted_text)
        .withColumns(updates)
        .drop(redacted_col)
    )


def _scan(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[Span]]:
    results = []
    for pattern_spans, tagger_spans in zip(
        find_pattern_spans(texts, whole_matches), tagger.spans(texts)
    ):
        combined_spans, max_end = [], 0
        for span in sorted(pattern_spans + tagger_spans, key=lambda span: span.start):
            if span.kind != TAGGED or span.end > max_end:
                combined_spans.append(span)
            max_end = max(max_end, span.end)
        results.append(combined_spans)
    return results


def _scan_to_arrow(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool
) -> pa.Array:
    return pa.array(_scan(texts, tagger, whole_matches), _SPANS_TYPE)


def _redact_texts(texts: pa.Array, tagger: SecretTagger, placeholder: str) -> pa.Array:
    """Redact texts with secrets; return null for the rest to avoid sending them back to the JVM."""
    redacted_texts = [
        _replace(text.as_py(), spans, placeholder) if spans else None
        for text, spans in zip(texts, _scan(texts, tagger))
    ]
    return pa.array(redacted_texts, pa.string())


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    clean_parts, max_end = [], 0
    for span in spans:
        if span.start > max_end or not clean_parts:
            clean_parts.append(text[max_end : span.start])
        max_end = max(max_end, span.end)
    return placeholder.join([*clean_parts, text[max_end:]])
