"""Corpus token statistics, computed from an exact histogram of document lengths in tokens.

The corpus is encoded once. The histogram has one row per distinct length, and its suffix sums
give totals, quantiles and truncation statistics for any context limit without a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    try_divide,
    zeroifnull,
)

from tillstone.llm.encoding import Encoder
from tillstone.llm.tasks import apply_text_udf
from tillstone.operators.slicing import SLICE, running_totals
from tillstone.sources.scratch import materialize

# Running totals are computed per length bucket, then offset by the totals of preceding buckets.
_LENGTH_BUCKET_WIDTH = 256


def count_tokens(
    docs: DataFrame, encoder: Encoder, output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of the full ``text``, replacing any column named ``output``.

    Null and empty texts have 0 tokens.
    """
    length = apply_text_udf(
        docs.sparkSession, encoder.lengths, "long", make_valid_utf8("text")
    )
    return docs.withColumn(output, length)


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct encoded ``length``, with its ``documents`` count and:

    - ``longer_documents`` and ``longer_tokens``: totals over all strictly longer documents;
    - ``total_documents`` and ``total_tokens``: totals over the corpus;
    - ``quantile``: the fraction of documents of this length or shorter;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    All rows are counted, including duplicates, and null texts have length 0. An empty input gives
    an empty histogram.
    """
    lengths = count_tokens(docs.select("text"), encoder, "length")
    counts = materialize(lengths.groupBy("length").agg(count("*").alias("documents")))
    return _with_suffix_sums(counts)


def summarize_histogram(histogram: DataFrame) -> DataFrame:
    """Return one row of ``documents``, ``tokens`` and the ``longest`` length; all 0 if empty."""
    sources = {
        "documents": "total_documents",
        "tokens": "total_tokens",
        "longest": "length",
    }
    return histogram.agg(
        *(zeroifnull(F.max(col)).alias(name) for name, col in sources.items())
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers each requested fraction (``share``) of documents."""
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("shares must be from 0 to 1")
    exact_probabilities = array(
        *(lit(Decimal(str(probability))) for probability in probabilities)
    )
    cumulative_count = F.col("total_documents") - F.col("longer_documents")
    candidates = histogram.withColumn("share", explode(exact_probabilities)).filter(
        cumulative_count >= F.col("share") * F.col("total_documents")
    )
    probability = F.col("share").cast("double").alias("share")
    return candidates.groupBy(probability).agg(F.min("length").alias("length"))


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Return ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` per ``context_limit``.

    ``limits`` defaults to every value from 0 to the longest length.
    """
    stats = with_context_limits(histogram, limits)
    return stats.select(
        "context_limit", "truncated_documents", "kept_tokens", "lost_tokens"
    )


def with_context_limits(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per limit with both the histogram and ``truncated_totals`` columns.

    ``length`` equals the limit, and ``documents`` is 0 if no document has exactly that length.
    """
    spark = histogram.sparkSession
    if limits is None:
        limits_df = spark.range(
            summarize_histogram(histogram).first().longest + 1
        ).toDF("length")
    elif all(limit >= 0 for limit in limits):
        limits_df = spark.createDataFrame(
            [(limit,) for limit in set(limits)], "length long"
        )
    else:
        raise ValueError("limits must not be negative")
    counts = (
        histogram.select("length", "documents")
        .join(limits_df, "length", "full")
        .fillna(0)
    )
    return (
        _with_suffix_sums(materialize(counts))
        .join(limits_df, "length", "semi")
        .select(
            "*",
            F.col("length").alias("context_limit"),
            F.col("longer_documents").alias("truncated_documents"),
            F.col("truncated_tokens").alias("kept_tokens"),
            (F.col("total_tokens") - F.col("truncated_tokens")).alias("lost_tokens"),
        )
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    length = F.col("length")
    documents = F.col("documents")
    measures = {"longer_documents": documents, "longer_tokens": documents * length}
    total_documents, total_tokens = map(
        _long_literal, counts.agg(*map(F.sum, measures.values())).first()
    )
    bucketed = counts.withColumn(SLICE, -floor(length / _LENGTH_BUCKET_WIDTH))
    suffix_sums = running_totals(bucketed, [], [length.desc()], measures)
    longer_documents, longer_tokens = map(F.col, measures)
    return suffix_sums.select(
        "length",
        "documents",
        *measures,
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
        try_divide(total_documents - longer_documents, total_documents).alias(
            "quantile"
        ),
        (total_tokens - longer_tokens + length * longer_documents).alias(
            "truncated_tokens"
        ),
    )


def _long_literal(value: int | None) -> Column:
    return lit(value or 0).cast("long")
