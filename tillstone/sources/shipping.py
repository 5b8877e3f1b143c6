"""Distribute this package to executors so that Spark tasks can import it."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillstone.sources import files
from tillstone.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_code(spark: SparkSession) -> None:
    """Ship this package to the executors, unless they can already import it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc not in _contexts_with_package and not _is_installed(spark):
            zip_path = files.qualify_path(
                spark, f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
            )
            files.write_bytes(spark, zip_path, _zip_sources())
            fs, hadoop_path = files.locate(spark, zip_path)
            fs.deleteOnExit(hadoop_path)
            sc.addPyFile(hadoop_path.toUri().toString())
        _contexts_with_package.add(sc)


def _is_installed(spark: SparkSession) -> bool:
    package = _PACKAGE_DIR.name

    def yield_if_importable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (batch for batch in batches if find_spec(package))

    num_tasks = spark.sparkContext.defaultParallelism
    probe_df = spark.range(num_tasks, numPartitions=num_tasks)
    return probe_df.mapInArrow(yield_if_importable, "id long").count() == num_tasks


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
