"""Queries that run each operator with production parameters on a full table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from tillstone.llm.decontamination.index import PositionalIndex
from tillstone.llm.decontamination.overlap import compute_benchmark_overlap
from tillstone.llm.dedup.simhash import find_near_duplicate_groups
from tillstone.llm.encoding import Encoder
from tillstone.llm.extraction.pages import extract_text
from tillstone.llm.language import fit_languages, identify_languages
from tillstone.llm.packing.sequences import pack_documents
from tillstone.llm.search.top_k import quantize, top_k
from tillstone.llm.secret_scan.patterns import PATTERN_KINDS
from tillstone.llm.secret_scan.scanning import find_secrets, fit_secret_tagger
from tillstone.llm.token_counts import length_histogram, with_context_limits
from tillstone.llm.toxicity.model import ToxicityModel
from tillstone.llm.toxicity.scoring import THRESHOLD, fit_toxicity, score_toxicity
from tillstone.llm.warc.archives import read_archives, write_archives
from tillstone.llm.warc.pages import archived_pages, pages_to_chunks
from tillstone.sources.scratch import new_scratch_path
from tillstone.sources.tables import read_table


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the ``labels`` table, excluding the held-out third."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out_of_toxicity()
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir), "score").select(
        "doc_id",
        _is_held_out_of_toxicity().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, its share and the full mixture (25% holdout)."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, folds=4)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        col("language.share").alias("score"),
        to_json("language.mixture").alias("mixture"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return compute_benchmark_overlap(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and rendered visible text of each page."""
    rendered_df = extract_text(read_table(spark, data_dir, "pages"))
    return rendered_df.select("page_id", "url", "rendered.title", "rendered.text")


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts, totals, quantile and retained tokens for each context limit.

    Limits range from 0 to the length of the longest document.
    """
    docs = read_table(spark, data_dir, "documents")
    return with_context_limits(length_histogram(docs, Encoder.from_file()))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and digest."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), Encoder.from_file()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(col("vec_id") % 100 == 0))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared scratch directory and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(pages_to_chunks(read_table(spark, data_dir, "pages")), archive_dir)
    pages_df = archived_pages(read_archives(spark, archive_dir))
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_held_out_of_toxicity() -> Column:
    return _is_in_fold(1, folds=3)
