"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import product
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstone.session import fallback_settings
from tillstone.sources import files

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames returned by ``materialize`` within the innermost ``materialize_with_cleanup`` call.
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("interim")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstone-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return f"{prefix}_{uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage like ``checkpoint()``, and also gives downstream steps column pruning
    and accurate size statistics for join planning. The data is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    fs, hadoop_path = files.locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_partitioned(
    df: DataFrame, flag_cols: Sequence[str]
) -> Callable[[str, bool], DataFrame]:
    """Write ``df`` like ``materialize``, partitioned by a few boolean columns.

    Returns a function that takes a flag column and a value, and reads only the matching partitions.
    Null flags are treated as false, and the flag columns are excluded from the result.
    """
    spark = df.sparkSession
    base_path = new_scratch_path(spark, "stage")
    # Allow a concurrent writer per flag combination; otherwise each task sorts all its rows first.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(2 ** len(flag_cols) + 1)
    }
    with fallback_settings(spark, writer_conf):
        normalized_df = df.withColumns(
            {flag: df[flag].eqNullSafe(True) for flag in flag_cols}
        )
        normalized_df.write.parquet(base_path, partitionBy=list(flag_cols))
    fs, hadoop_path = files.locate(spark, base_path)
    fs.deleteOnExit(hadoop_path)

    def read_partitions(flag: str, value: bool) -> DataFrame:
        partition_dirs = {name: [f"{name}=true", f"{name}=false"] for name in flag_cols}
        partition_dirs[flag] = [f"{flag}={str(value).lower()}"]
        paths = (
            "/".join([base_path, *segments])
            for segments in product(*partition_dirs.values())
        )
        # Spark does not create directories for empty partitions.
        partition_paths = [files.make_folder(spark, path) for path in paths]
        return spark.read.schema(df.drop(*flag_cols).schema).parquet(*partition_paths)

    return read_partitions


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _intermediate_tables.set(intermediate_dfs)
    try:
        df = build_fn()
    finally:
        _intermediate_tables.reset(token)
    result_df = materialize(df)
    for intermediate_df in intermediate_dfs:
        if intermediate_df in _materialized_paths:
            release(intermediate_df)
    return result_df


def release(df: DataFrame) -> None:
    """Immediately delete the files behind a ``materialize`` result. It must not be read again."""
    fs, hadoop_path = files.locate(df.sparkSession, _materialized_paths.pop(df))
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant that cleans up on block exit, for long-running jobs."""
    temp_dir = new_scratch_path(spark, "stage")

    def materialize_temp(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_temp
    finally:
        fs, hadoop_path = files.locate(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
