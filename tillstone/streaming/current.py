"""Merge-on-read tables for streaming aggregates, with write cost proportional to the changes.

Each micro-batch appends only its updated rows, and readers select the latest row per key. As
appended directories accumulate, the newest are compacted and superseded rows are dropped.
Compaction is size-tiered: a directory is included only once the newer ones reach a comparable
total size, so a row is rewritten about once per doubling of the table, not once per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.columns import quoted
from tillstone.sources import files
from tillstone.sources.database import Database, Snapshot
from tillstone.streaming.runtime import Commit, start_exactly_once_query

_INCREMENT = "increment"


@dataclass(frozen=True)
class Upkeep:
    """Maximum directory count before compaction, and retention of superseded data in commits."""

    max_folders: int = 16
    retained_commits: int = 60


@dataclass(frozen=True)
class CurrentTable:
    """The latest row per key in ``<name>_changes``. In a namespace, exposed as the view ``name``."""

    name: str
    keys: tuple[str, ...]

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def read(self, database: Database) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(database.table(self.changes)).drop(_INCREMENT)

    def follow(
        self,
        aggregate_df: DataFrame,
        database: Database,
        every: str | None,
        policy: Upkeep,
    ) -> StreamingQuery:
        """Start the streaming query that upserts ``aggregate_df`` into the table."""

        def with_version(df: DataFrame, version: int) -> DataFrame:
            return df.withColumn(_INCREMENT, lit(version).cast("bigint"))

        def append_changes(
            batch_df: DataFrame, snapshot: Snapshot, commit: Commit
        ) -> None:
            paths = commit(
                {self.changes: with_version(batch_df, snapshot.version)}
            ).parts[self.changes]
            if len(paths) > policy.max_folders:
                sizes = [files.get_size_bytes(database.spark, path) for path in paths]
                database.compact(
                    self.changes, _count_folders_to_compact(sizes), self._latest
                )
            database.reclaim(policy.retained_commits)

        database.create_tables({self.changes: with_version(aggregate_df, 0).schema})
        if database.namespace is not None:
            namespace = quoted(database.namespace)
            view = f"{namespace}.{quoted(self.name)}"
            changelog = f"{namespace}.{quoted(self.changes)}"
            database.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * EXCEPT ({_INCREMENT}, age) "
                f"FROM (SELECT *, {self._age} FROM {changelog}) WHERE age = 1"
            )
        writer = aggregate_df.writeStream.outputMode("update")
        return start_exactly_once_query(
            writer, database, self.changes, append_changes, every
        )

    @property
    def _age(self) -> str:
        """SQL that ranks each key's rows, latest first. A directory has at most one row per key."""
        keys = ", ".join(map(quoted, self.keys))
        return (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {_INCREMENT} DESC) AS age"
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", self._age).filter("age = 1").drop("age")


def _count_folders_to_compact(sizes: list[int]) -> int:
    """Count the newest two directories, plus older ones until one exceeds the cumulative size."""
    count = 2
    while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
        count += 1
    return count
