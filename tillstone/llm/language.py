"""Language identification with support for multilingual documents.

A document is modelled as a sequence of short monolingual spans, each scored by the likelihood of
its character n-grams. Expectation-maximisation (EM) estimates the document's language proportions.
Languages are then selected greedily, largest proportion first, as long as each improves the
likelihood by more than a penalty. The selection follows Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (TACL 2014).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tillstone.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from tillstone.llm.tasks import apply_text_udf, iter_text_batches
from tillstone.sources.shipping import ship_code

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Probability mass reserved for unseen n-grams in each language.
_SMOOTHING = 0.01
# Lower bound on a span's likelihood ratio, which limits the influence of foreign names.
_MIN_RATIO = 1e-4
# Log-probabilities looked up per batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 18
_RESULT_SCHEMA = "struct<lang: string, share: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, with parameters for mixture inference.

    ``log_probabilities`` has a column per language, a row per bucket and a final row of zeros.
    ``span`` is in characters. Each additional language must improve the log-likelihood by
    ``penalty`` plus half the logarithm of the number of spans.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    span: int = 24
    iterations: int = 8
    penalty: float = 8.0

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's primary language, its share, and all detected languages by share."""
        strings = texts.to_pylist()
        valid_rows = [
            row for row, text in enumerate(strings) if any(map(str.isalpha, text or ""))
        ]
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages and valid_rows:
            code_points, text_offsets = _normalize_code_points(
                strings[row] for row in valid_rows
            )
            likelihoods, span_counts = self._span_likelihoods(code_points, text_offsets)
            shares[valid_rows, 1:] = self._select(likelihoods, span_counts).T
        return _build_result_structs(shares, pa.array([UNDETERMINED, *self.languages]))

    def _span_likelihoods(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return language likelihoods relative to each span's maximum, and span counts per text."""
        span_counts = -(-np.diff(text_offsets) // self.span)
        starts = (
            np.repeat(text_offsets[:-1], span_counts)
            + concat_ranges(0, span_counts) * self.span
        )
        text_ends = np.repeat(text_offsets[1:], span_counts)
        char_offsets = np.arange(self.span)[:, None]
        batch_size = max(1, _CELLS_PER_BATCH // (self.span * len(self.languages)))
        scores = np.zeros((len(self.languages), len(starts)))
        for buckets in _iter_ngram_buckets(code_points):
            for batch_start in range(0, len(starts), batch_size):
                batch_slice = slice(batch_start, batch_start + batch_size)
                positions = starts[batch_slice] + char_offsets
                rows = np.where(
                    positions < text_ends[batch_slice],
                    buckets.take(positions, mode="clip"),
                    _BUCKETS,
                )
                scores[:, batch_slice] += (
                    self.log_probabilities.take(rows, axis=0).sum(0).T
                )
        scores -= scores.max(0)
        # Each character is scored once per n-gram length, so average to avoid overcounting it.
        scores /= MAX_NGRAM_LENGTH
        return (
            np.maximum(np.exp(scores, out=scores), _MIN_RATIO, out=scores),
            span_counts,
        )

    def _select(self, likelihoods: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
        """Select languages greedily by penalised likelihood and return their proportions."""
        initial_shares, _ = self._estimate(likelihoods, span_counts)
        order = np.argsort(-initial_shares, axis=0, kind="stable")
        best_shares = np.zeros_like(initial_shares)
        best_loglik = np.full(len(span_counts), -np.inf)
        is_active = np.ones(len(span_counts), bool)
        for num_languages in range(1, len(self.languages) + 1):
            active_texts = np.flatnonzero(is_active)
            if not len(active_texts):
                break
            candidates = order[:num_languages, active_texts]
            counts = span_counts[active_texts]
            active_spans = np.flatnonzero(np.repeat(is_active, span_counts))
            shares, loglik = self._estimate(
                likelihoods[candidates.repeat(counts, 1), active_spans], counts
            )
            improved = (
                loglik - best_loglik[active_texts] > self.penalty + np.log(counts) / 2
            )
            best_shares[candidates[:, improved], active_texts[improved]] = shares[
                :, improved
            ]
            best_loglik[active_texts], is_active[active_texts] = loglik, improved
        return best_shares

    def _estimate(
        self, likelihoods: np.ndarray, span_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the given languages and return the proportions and log-likelihoods."""
        text_starts = sizes_to_offsets(span_counts)[:-1]
        shares = np.full((len(likelihoods), len(span_counts)), 1 / len(likelihoods))
        joint = likelihoods / len(likelihoods)
        for _ in range(self.iterations):
            joint /= joint.sum(0)
            shares = np.add.reduceat(joint, text_starts, axis=1) / span_counts
            np.multiply(likelihoods, shares.repeat(span_counts, 1), out=joint)
        return shares, np.add.reduceat(np.log(joint.sum(0)), text_starts)


def fit_languages(docs_df: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with no language or no letters are ignored; duplicates are counted each time. Counts are
    pre-aggregated within each task before the shuffle. The model takes 1 MiB per language. Raises
    ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values.
    """
    labelled_df = docs_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang holds more than {max_languages} different values")
    ship_code(docs_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, count long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = pc.unique(totals["lang"]).sort()
    rows = pc.index_in(totals["lang"], languages).to_numpy()
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts[rows, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        1, keepdims=True
    ) + _SMOOTHING / _BUCKETS
    log_probabilities = np.zeros((_BUCKETS + 1, len(languages)), np.float32)
    log_probabilities[:_BUCKETS] = np.log(probabilities).T
    return LanguageModel(languages.to_pylist(), log_probabilities)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace ``output_col``, a struct of the languages detected in the full ``text``.

    ``lang`` is the primary language, ``share`` is its proportion, and ``mixture`` lists the
    selected languages by descending share, with ties broken by name. The result is ``und``, 0 and
    an empty list if the text is null or has no letters, or if the model has no languages. Rows are
    scored independently, with no deduplication or shuffle.
    """
    prediction = apply_text_udf(
        docs_df.sparkSession, model.identify, _RESULT_SCHEMA, make_valid_utf8("text")
    )
    return docs_df.withColumn(output_col, prediction)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_BUCKETS, np.int64)
            for batch_slice in iter_text_batches(texts):
                for buckets in _iter_ngram_buckets(
                    _normalize_code_points(texts[batch_slice].to_pylist())[0]
                ):
                    counts += np.bincount(buckets, minlength=_BUCKETS)
            seen_buckets = np.flatnonzero(counts).astype(np.int32)
            labels = pa.repeat(language, len(seen_buckets))
            yield pa.record_batch(
                {"lang": labels, "bucket": seen_buckets, "count": counts[seen_buckets]}
            )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map code points in Unicode planes 0 to 3 to lowercase for letters and marks, else to zero."""
    characters = map(chr, range(4 << 16))
    code_points = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(code_points, np.uint32)


def _normalize_code_points(
    texts: Iterable[str | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with a single zero after each word, and per-text offsets."""
    padded_texts = [f"{text or ''} " for text in texts]
    raw_code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    code_points = _build_lowercase_table().take(raw_code_points, mode="clip")
    is_letter = code_points != 0
    indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    return code_points.take(indices), np.searchsorted(
        indices, sizes_to_offsets(np.array([*map(len, padded_texts)]))
    )


def _iter_ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the within-word n-grams ending at each position."""
    is_letter = code_points != 0
    hashes = np.zeros_like(code_points)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes * is_letter, 1) + code_points + np.uint32(length << 21)
        ) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)


def _build_result_structs(shares: np.ndarray, labels: pa.Array) -> pa.Array:
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), sorted_shares[is_present]], ["lang", "share"]
    )
    return pa.StructArray.from_arrays(
        [
            labels.take(order[:, 0]),
            sorted_shares[:, 0],
            to_list_array(components, sizes_to_offsets(is_present.sum(1))),
        ],
        ["lang", "share", "mixture"],
    )
