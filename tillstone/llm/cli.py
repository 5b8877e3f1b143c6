"""CLI for the corpus operators. Each command reads Parquet tables and writes to a new folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstone.llm.decontamination import overlap
from tillstone.llm.dedup import simhash
from tillstone.llm.encoding import Encoder
from tillstone.llm.extraction.pages import pages_to_documents
from tillstone.llm.language import fit_languages, identify_languages
from tillstone.llm.packing.sequences import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from tillstone.llm.search.top_k import quantize, top_k
from tillstone.llm.secret_scan import scanning
from tillstone.llm.token_counts import length_histogram
from tillstone.llm.toxicity import scoring
from tillstone.llm.warc.archives import read_archives, write_archives
from tillstone.llm.warc.pages import pages_to_chunks, restore_pages
from tillstone.session import build_session


def archive(spark: SparkSession, pages: str, archives: str) -> DataFrame:
    """Add pages to a folder of WARC archives; the output lists the new files."""
    return write_archives(pages_to_chunks(spark.read.parquet(pages)), archives)


def unarchive(spark: SparkSession, archives: str) -> DataFrame:
    """Read the pages in a folder of WARC archives."""
    return restore_pages(read_archives(spark, archives))


def extract(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the visible text of pages into documents."""
    return pages_to_documents(spark.read.parquet(pages))


def languages(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Add each document's language mixture, using a model trained on a table of text and lang."""
    model = fit_languages(spark.read.parquet(labelled))
    return identify_languages(spark.read.parquet(documents), model)


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    threshold: float = scoring.THRESHOLD,
) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents."""
    docs = spark.read.parquet(documents)
    model = scoring.fit_toxicity(docs, spark.read.parquet(labels))
    return scoring.drop_toxic(docs, model, threshold)


def dedup(
    spark: SparkSession, documents: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window: int = overlap.WINDOW,
    slop: int = 0,
) -> DataFrame:
    """Drop documents whose overlap with a benchmark reaches the contamination threshold."""
    return overlap.drop_contaminated(
        *map(spark.read.parquet, (documents, benchmark)), window, slop
    )


def redact(
    spark: SparkSession, documents: str, placeholder: str = scanning.PLACEHOLDER
) -> DataFrame:
    """Replace secrets in documents with a placeholder."""
    docs = spark.read.parquet(documents)
    return scanning.redact_secrets(docs, scanning.fit_secret_tagger(docs), placeholder)


def count_tokens(spark: SparkSession, documents: str, tokenizer: str = "") -> DataFrame:
    """Compute a histogram of document lengths in tokens."""
    return length_histogram(spark.read.parquet(documents), Encoder.from_file(tokenizer))


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str = "",
    window: int = PackingSettings.window,
    end_id: int = PackingSettings.end_id,
) -> DataFrame:
    """Pack documents into training sequences, one per row."""
    encoder = Encoder.from_file(tokenizer)
    settings = PackingSettings(window, end_id)
    return assemble_sequences(
        pack_documents(spark.read.parquet(documents), encoder, settings)
    )


def search(
    spark: SparkSession, embeddings: str, queries: str, k: int = 10
) -> DataFrame:
    """Find the top k vectors for each query by inner product."""
    return top_k(
        *(quantize(spark.read.parquet(path)) for path in (embeddings, queries)), k
    )


_COMMANDS = (
    archive,
    unarchive,
    extract,
    languages,
    drop_toxic,
    dedup,
    decontaminate,
    redact,
    count_tokens,
    pack,
    search,
)


def build_parser() -> ArgumentParser:
    """Build one subcommand per entry in ``_COMMANDS``; parameters with defaults become options."""
    parser = ArgumentParser(prog="python -m tillstone.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if (default := parameter.default) is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, type=type(default), default=default)
        subparser.add_argument("output", help="a folder that does not exist yet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from spark-submit or spark-defaults.conf."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    job(build_session(), **arguments).write.parquet(output)
