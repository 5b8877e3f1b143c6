"""End-to-end CLI tests that run each command on the previous command's output."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import to_multiset
from tillstone.llm.cli import main


def run(*args):
    main([str(arg) for arg in args])


def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path):
    pages_path, benchmark_path = (
        f"{small_dir}/{name}.parquet" for name in ("pages", "benchmark")
    )
    run("archive", pages_path, tmp_path / "archives", tmp_path / "listing")
    run("unarchive", tmp_path / "archives", tmp_path / "pages")
    run("extract", tmp_path / "pages", tmp_path / "texts")
    run(
        "languages",
        tmp_path / "texts",
        f"{small_dir}/documents.parquet",
        tmp_path / "tagged",
    )
    run("dedup", tmp_path / "tagged", tmp_path / "distinct", "--max-distance", 3)
    run(
        "decontaminate",
        tmp_path / "distinct",
        benchmark_path,
        tmp_path / "clean",
        "--slop",
        1,
    )
    run("count-tokens", tmp_path / "clean", tmp_path / "lengths")
    run("pack", tmp_path / "clean", tmp_path / "sequences", "--window", 512)

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert to_multiset(read_output("pages")) == to_multiset(
        spark.read.parquet(pages_path)
    )
    totals = read_output("lengths").first()
    lengths = [len(row.token_ids) // 4 for row in read_output("sequences").collect()]
    assert (max(lengths), sum(lengths)) == (
        512,
        totals.total_tokens + totals.total_documents,
    )


def test_does_not_overwrite_existing_output(spark, small_dir, tmp_path):
    embeddings_path = f"{small_dir}/embeddings.parquet"
    run("search", embeddings_path, embeddings_path, tmp_path / "nearest", "--k", 1)
    with pytest.raises(AnalysisException, match="already exists"):
        run("extract", f"{small_dir}/pages.parquet", tmp_path / "nearest")
    result_df = spark.read.parquet(str(tmp_path / "nearest"))
    assert result_df.count() == spark.read.parquet(embeddings_path).count()
