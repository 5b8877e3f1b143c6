"""Fit a toxicity model on labelled documents and use it to score or filter a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillstone.llm.tasks import apply_text_udf
from tillstone.llm.toxicity.model import ToxicityModel
from tillstone.llm.toxicity.training import ToxicitySettings, train
from tillstone.sources.scratch import materialize

THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) joined with ``labels`` (``doc_id``, ``toxic``).

    The sample holds at most ``max_texts_per_class`` whole texts and ``max_bytes_per_class`` bytes
    per class. Sampling is by text hash, so the model does not depend on partitioning and
    duplicates count once. A text with conflicting labels is treated as toxic. Null ids, labels and
    texts are ignored. Without examples of both classes, the model scores everything 0.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        "text",
        xxhash64("text", lit(settings.seed)).alias("draw"),
        octet_length("text").alias("size"),
    ).filter(col("size").between(1, settings.max_bytes_per_class))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labelled = texts.drop("text").join(doc_labels, "doc_id")
    candidates = materialize(
        labelled.groupBy("draw", "size").agg(F.max("toxic").alias("toxic"))
    )

    label_by_hash = {
        key: toxic
        for toxic in (False, True)
        for key in _sample_class(candidates, toxic, settings)
    }
    hashes_df = spark.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_hash), pa.int64())})
    )
    deduplicated_text = make_valid_utf8(F.min("text"))
    sample_df = (
        texts.join(broadcast(hashes_df), "draw").groupBy("draw").agg(deduplicated_text)
    )
    hashes, sample = sample_df.toArrow().sort_by("draw").columns
    return train(
        sample.combine_chunks(),
        [label_by_hash[key] for key in hashes.to_pylist()],
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add the probability that ``text`` is toxic, replacing any column named ``output``.

    The score is the maximum over all sliding windows, so one toxic passage flags a text of any
    length. Null texts and texts without words score 0. Each row is scored independently,
    including duplicates, with no shuffle.
    """
    return docs.withColumn(output, _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, model.scores, "double", make_valid_utf8("text")
    )


def _sample_class(
    candidates: DataFrame, toxic: bool, settings: ToxicitySettings
) -> list[int]:
    """Return the lowest hashes of one class whose texts fit within the count and byte limits."""
    class_df = candidates.filter(col("toxic") == toxic).select("draw", "size")
    remaining_bytes = settings.max_bytes_per_class
    hashes = []
    for text_hash, size in (
        class_df.orderBy("draw").limit(settings.max_texts_per_class).collect()
    ):
        if size <= remaining_bytes:
            hashes.append(text_hash)
            remaining_bytes -= size
    return hashes
