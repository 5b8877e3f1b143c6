"""Helpers for running this package's NumPy code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstone.llm.arrays import iter_batch_slices
from tillstone.sources.shipping import ship_code

Value = TypeVar("Value")

# Intermediate arrays take tens of bytes per byte of text, so batches are split to limit memory use.
TEXT_BATCH_BYTES = 2 << 20


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size, such as a model, to the executors."""
    ship_code(spark)
    return spark.sparkContext.broadcast(value)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_batches(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes. An oversized text gets its own slice, unsplit."""
    return iter_batch_slices(text_sizes(texts) + 1, limit)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. The first column must hold the texts.

    ``func`` is broadcast, along with its model if it is a bound method.
    """
    broadcast_func = share(spark, func)

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        results = []
        for batch_slice in iter_text_batches(arrays[0]):
            results.append(
                broadcast_func.value(*(array[batch_slice] for array in arrays))
            )
            # Arrow's memory pool would otherwise retain about 100 MB in every worker.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(*columns)
