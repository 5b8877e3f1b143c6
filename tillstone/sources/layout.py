"""Table layouts that speed up lookups through data skipping, like an index in a row store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year

_BUCKET = "lookup_bucket"
_YEAR = "lookup_year"


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order for lookups by string columns and an optional date column.

    Rows are sorted by the lookup columns across all files, so that any filter on them skips row
    groups using Parquet statistics. Partitioning by a hash of the first string column and by year
    lets ``read`` prune files without opening them. The hash is used because the raw value would
    not round-trip: an empty string partition value is read back as null.
    """

    schema: str
    row_id: str
    text_columns: tuple[str, ...]
    date_column: str | None = None
    buckets: int = 16

    @property
    def lookup_columns(self) -> list[str]:
        return [*self.text_columns, *([self.date_column] if self.date_column else [])]

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path`` with ``df`` in this layout.

        The row ID is the last sort column, which spreads a hot key over many tasks and files.
        """
        partition_cols = self._folder_columns()
        sort_cols = [*partition_cols, *self.lookup_columns, self.row_id]
        sorted_df = (
            df.withColumns(partition_cols)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.text_columns[1:]
        }
        writer = sorted_df.write.options(
            partitionOverwriteMode="static", **bloom_options
        )
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))

    def read(
        self,
        spark: SparkSession,
        path: str,
        since: date | None = None,
        until: date | None = None,
        **equality_filters: str,
    ) -> DataFrame:
        """Read the rows that match the equality filters and the inclusive date range."""
        partition_cols = self._folder_columns()
        schema = ", ".join([self.schema, *(f"{name} int" for name in partition_cols)])
        df = spark.read.schema(schema).parquet(path)
        for name, value in equality_filters.items():
            df = df.filter(col(name) == value)
            if name == self.text_columns[0]:
                df = df.filter(col(_BUCKET) == self._bucket(lit(value)))
        if since:
            df = df.filter(
                (col(self.date_column) >= since) & (col(_YEAR) >= since.year)
            )
        if until:
            df = df.filter(
                (col(self.date_column) <= until) & (col(_YEAR) <= until.year)
            )
        return df.drop(*partition_cols)

    def _folder_columns(self) -> dict[str, Column]:
        partition_cols = {_BUCKET: self._bucket(col(self.text_columns[0]))}
        if self.date_column:
            partition_cols[_YEAR] = year(self.date_column)
        return partition_cols

    def _bucket(self, value: Column) -> Column:
        return pmod(F.hash(value), lit(self.buckets))
