"""Read and write Parquet tables in plain directories."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone.functions.columns import column
from tillstone.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match ``schema`` by position, as ``INSERT INTO`` does."""
    if len(df.columns) != len(schema):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    return df.select(
        *(
            column(name).cast(field.dataType).alias(field.name)
            for name, field in zip(df.columns, schema)
        )
    )


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Build each report, write it to ``output_dir/<name>`` and return the written tables.

    Every run overwrites every report, so a rerun replaces partial output from an interrupted run.
    """

    def write_report(name: str) -> DataFrame:
        return overwrite(reports[name](), f"{output_dir}/{name}")

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))
