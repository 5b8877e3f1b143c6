"""Measure each document's overlap with a benchmark and drop contaminated documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tillstone.llm.decontamination.index import PositionalIndex
from tillstone.llm.identity import with_identity
from tillstone.sources.scratch import materialize, release

WINDOW = 13
MIN_PERCENT = 5
_ROW_KEY = ["segment", "slot"]


def compute_benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Compute each indexed row's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts the words covered by ``passages``, and ``item_ids`` lists the matched items.
    A row is ``contaminated`` if ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.
    Null and empty texts have no words and are never flagged; an empty benchmark flags nothing.
    Null and duplicate ``doc_id`` values are preserved. Benchmark rows that share an id count as
    one item. An item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    passages = index.passages(benchmark, window, slop)
    preceding_rows = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = col("end") - greatest("start", F.max("end").over(preceding_rows))
    hits = (
        passages.withColumn("fresh", greatest(added_coverage, lit(0)))
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum("fresh").alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
            collect_set(struct("start", "end", "item_id")).alias("passages"),
        )
    )
    n_hit = zeroifnull("n_hit")
    return index.documents.join(hits, _ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        sort_array(coalesce("passages", array())).alias("passages"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated.

    All other rows are returned unchanged, including duplicates. Each row is evaluated on its own
    text, even if its ``doc_id`` is null or duplicated.
    """
    keyed_docs, texts, key_col = with_identity(docs)
    index = PositionalIndex.build(texts)
    overlap = compute_benchmark_overlap(index, benchmark, window, slop, min_percent)
    contaminated = overlap.filter("contaminated").select(col("doc_id").alias(key_col))
    contaminated_keys = materialize(contaminated.distinct())
    release(index.rows)
    return keyed_docs.join(contaminated_keys, key_col, "anti").drop(key_col)
