"""Pack related documents into fixed-length training sequences using BM25 retrieval.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model
Pre-Training" (ACL 2024). The corpus is indexed in shards, every shard is searched for every seed,
and the placed documents are then split into chunks at sequence boundaries.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    reduce,
    sort_array,
    struct,
)

from tillstone.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    offsets_to_group_ids,
    concat_ranges,
)
from tillstone.llm.encoding import Encoder
from tillstone.llm.packing.bm25 import ShardIndex, CorpusStatistics
from tillstone.llm.packing.chains import place_documents
from tillstone.llm.packing.retrieval import FREE_SHUFFLE_FILES
from tillstone.llm.packing.shards import deal_into_shards
from tillstone.llm.tasks import share, iter_text_batches
from tillstone.session import fallback_settings
from tillstone.sources.scratch import materialize

_INDEXED_SCHEMA = "text string, part long, slot long, lengths binary, index binary"
_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, score double, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token ID and shard size for packing.

    ``shard_bytes`` is the approximate amount of text per shard index. It limits task memory
    without restricting the search, which always covers all shards.
    """

    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_bytes < 1:
            raise ValueError("window and shard_bytes must be positive")


def pack_documents(
    docs: DataFrame, encoder: Encoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences, returning one row per document chunk.

    Each document is tokenized and terminated with ``end_id``. A sequence starts with a seed and is
    filled with the seed's top unused neighbours in the corpus. The document that overflows seeds
    the next sequence, so only the last sequence of a chain can be short. A seed with no neighbours
    is followed by the first unused document by shard and ID; ties are broken in the same order.

    A chunk is ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, placed at
    ``offset`` in ``sequence_id``. ``token_ids`` holds them as little-endian uint32, and ``score``
    is the BM25 score that selected the document, or 0. Every token of every row is in exactly one
    chunk, even for duplicate rows or a null ``doc_id``. Null text is treated as empty.
    """
    sharded_df, statistics = deal_into_shards(docs, settings.shard_bytes)
    packer_broadcast = share(docs.sparkSession, _Packer(encoder, statistics, settings))

    def index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard arrives as one batch, unless it has very many duplicate rows with the same ID.
        for batch_id, batch in enumerate(batches):
            yield packer_broadcast.value.index(
                batch, batch["shard"][0].as_py() << 32 | batch_id
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_slice in iter_text_batches(batch["text"]):
                yield packer_broadcast.value.cut(batch[doc_slice])

    doc_id_ddl = f"doc_id {sharded_df.dtypes[0][1]}"
    by_shard = sharded_df.withColumn("text", make_valid_utf8("text")).groupBy("shard")
    with fallback_settings(docs.sparkSession, FREE_SHUFFLE_FILES):
        indexed_df = materialize(
            by_shard.applyInArrow(index_shard, f"{doc_id_ddl}, {_INDEXED_SCHEMA}")
        )
    placements_df = place_documents(indexed_df, statistics, settings.window)
    placed_docs_df = indexed_df.drop("lengths", "index").join(
        placements_df, ["part", "slot"]
    )
    return placed_docs_df.mapInArrow(split_documents, f"{doc_id_ddl}, {_PIECE_SCHEMA}")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``offsets`` and ``token_ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            reduce("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
        )
    )


@dataclass(frozen=True)
class _Packer:
    encoder: Encoder
    statistics: CorpusStatistics
    settings: PackingSettings

    def index(self, shard: pa.RecordBatch, part: int) -> pa.RecordBatch:
        """Index a shard and assign slots. Only the first row holds ``lengths`` and ``index``."""
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        lengths = (self.encoder.lengths(shard["text"]).to_numpy() + 1).astype("<u4")
        pickled_index = pickle.dumps(ShardIndex(shard["text"], self.statistics))
        null_padding = [None] * (len(shard) - 1)
        return pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "text": shard["text"],
                "part": np.full(len(shard), part),
                "slot": np.arange(len(shard)),
                "lengths": pa.array([lengths.tobytes(), *null_padding], pa.binary()),
                "index": pa.array([pickled_index, *null_padding], pa.binary()),
            }
        )

    def cut(self, placed_docs: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize documents and split them into chunks by their ``position`` in a ``chain``."""
        window = self.settings.window
        token_ids, offsets = self.encoder.encode(placed_docs["text"])
        token_stream = np.insert(token_ids, offsets[1:], self.settings.end_id)
        lengths = np.diff(offsets) + 1
        positions = placed_docs["position"].to_numpy()
        chunk_counts = (positions + lengths - 1) // window - positions // window + 1
        rows = offsets_to_group_ids(sizes_to_offsets(chunk_counts))
        sequences = concat_ranges(positions // window, chunk_counts)
        starts = np.maximum(positions[rows], sequences * window)
        sizes = (
            np.minimum((positions + lengths)[rows], (sequences + 1) * window) - starts
        )
        return pa.record_batch(
            {
                "doc_id": placed_docs["doc_id"].take(rows),
                "start": starts - positions[rows],
                "length": sizes,
                "doc_tokens": lengths[rows],
                "sequence_id": (placed_docs["chain"].to_numpy()[rows] << 32)
                + sequences,
                "offset": starts % window,
                "score": placed_docs["score"].take(rows),
                "token_ids": to_binary_array(
                    token_stream, sizes_to_offsets(sizes)
                ).cast(pa.binary()),
            }
        )
