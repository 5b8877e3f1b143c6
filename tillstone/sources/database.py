"""A set of Parquet tables with atomic multi-table commits.

Spark cannot update a Parquet table or commit to several at once. A job therefore writes its
output to new directories, then publishes one small manifest listing every table's directories.
Until the manifest is published, readers see the previous version; a job that fails earlier has
no visible effect. The manifest also records the applied runs, which makes restarts idempotent.

    <location>/<table>/<part>/*.parquet
    <location>/_manifests/0000000007.json
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstone.functions.columns import quoted
from tillstone.session import run_concurrently
from tillstone.sources import files
from tillstone.sources.tables import cast_by_position

_RUN = "run"


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table in this commit after its base snapshot. Nothing was committed."""


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a change to apply only once: a job, a caller-supplied run ID and an optional step."""

    job: str
    run_id: str
    step: int = 0

    @property
    def name(self) -> str:
        return f"{self.job}/{self.run_id}"

    def tag(self, audit_df: DataFrame) -> DataFrame:
        """Tag rows with this run's name so that ``Snapshot.rows_of`` can filter on it."""
        return audit_df.withColumn(_RUN, lit(self.name))


@dataclass(frozen=True)
class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    spark: SparkSession
    version: int = 0
    schemas: Mapping[str, dict] = field(default_factory=dict)
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    runs: Mapping[str, int] = field(default_factory=dict)
    sort_orders: Mapping[str, list[str]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema."""
        if name not in self:
            raise KeyError(f"no table {name!r} among {sorted(self.schemas)}")
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        schema = self.schema(name)
        if not self.parts[name]:
            return self.spark.range(1).select().limit(0).to(schema)
        return self.spark.read.schema(schema).parquet(*self.parts[name])

    def has_applied(self, run: IdempotencyKey) -> bool:
        """Return whether the run has committed this step or a later one."""
        return self.runs.get(run.name, -1) >= run.step

    def rows_of(self, run: IdempotencyKey, name: str) -> DataFrame:
        """Return the rows that a run appended to an audit table."""
        return self.table(name).filter(col(_RUN) == run.name).drop(_RUN)


class Database:
    """The tables under one location, optionally registered in a catalog namespace."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.namespace = namespace
        self._written: set[str] = set()
        self._superseded_at: dict[str, int] = {}

    @classmethod
    def named(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> Database:
        """Create or open a namespace. ``location`` defaults to a path in the Spark warehouse."""
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}"
        if location:
            spark.sql(
                f"{create_sql} LOCATION :path",
                {"path": files.qualify_path(spark, location)},
            )
        else:
            spark.sql(create_sql)
        metadata_df = spark.sql(f"DESCRIBE NAMESPACE {quoted(namespace)}")
        actual_location = unquote(
            metadata_df.filter("info_name = 'Location'").first().info_value
        )
        if location and files.qualify_path(spark, location) != files.qualify_path(
            spark, actual_location
        ):
            raise ValueError(
                f"namespace {namespace!r} already lies at {actual_location}"
            )
        database = cls(spark, actual_location, namespace)
        snapshot = database.snapshot()
        database._show_in_catalog(snapshot, snapshot.parts)
        return database

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        manifest_path = files.find_last_match(
            self.spark, f"{self.location}/_manifests/*.json"
        )
        manifest = (
            json.loads(files.read_text(self.spark, manifest_path))
            if manifest_path
            else {}
        )
        return Snapshot(self.spark, **manifest)

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use a snapshot for consistent multi-table reads."""
        return self.snapshot().table(name)

    def create_tables(
        self,
        schemas: Mapping[str, StructType],
        existing_paths: Mapping[str, str] | None = None,
        sort_orders: Mapping[str, Sequence[str]] | None = None,
    ) -> Snapshot:
        """Create the tables in ``schemas`` that do not exist yet.

        A table starts empty, or with the Parquet data at its entry in ``existing_paths``, which is
        read in place and never copied or modified. Each write to a table with a sort order is
        sorted across its output files, so that filters on the sort columns skip most files.
        """
        base = self.snapshot()
        new_schemas = {
            name: schemas[name].toNullable().jsonValue()
            for name in schemas
            if name not in base
        }
        table_sort_orders = {
            name: list(sort_cols) for name, sort_cols in (sort_orders or {}).items()
        }
        if not new_schemas and table_sort_orders.items() <= base.sort_orders.items():
            return base
        paths = existing_paths or {}
        parts = {
            name: [files.qualify_path(self.spark, paths[name])] if name in paths else []
            for name in new_schemas
        }
        return self._publish(
            base, parts, schemas=new_schemas, sort_orders=table_sort_orders
        )

    def commit(
        self,
        base: Snapshot,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        run: IdempotencyKey | None = None,
    ) -> Snapshot:
        """Atomically append to some tables and overwrite others, on top of ``base``.

        Columns are matched by position and cast to the table's types. A table that does not
        exist yet is created with its DataFrame's schema. Concurrent commits since ``base`` are
        allowed as long as they only modified other tables.
        """
        append, replace = append or {}, replace or {}
        changes = {**append, **replace}
        schemas = {
            name: base.schema(name) if name in base else df.schema.toNullable()
            for name, df in changes.items()
        }

        def write_table(name: str) -> list[str]:
            path = self._write(
                base, name, cast_by_position(changes[name], schemas[name])
            )
            return [path] if name in replace else [*base.parts.get(name, []), path]

        parts = dict(zip(changes, run_concurrently(self.spark, write_table, changes)))
        json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
        runs = {run.name: run.step} if run else {}
        return self._publish(base, parts, schemas=json_schemas, runs=runs)

    def compact(
        self,
        name: str,
        num_recent_parts: int | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Snapshot:
        """Compact a table's data directories, or only the last ``num_recent_parts``, into one.

        ``merge_fn`` may drop rows that are superseded by other rows in those directories.
        """
        base = self.snapshot()
        schema = base.schema(name)
        parts = base.parts[name]
        if not parts:
            return base
        retained_parts = parts[:-num_recent_parts] if num_recent_parts else []
        df = merge_fn(
            self.spark.read.schema(schema).parquet(*parts[len(retained_parts) :])
        )
        if name not in base.sort_orders:
            df = df.hint("rebalance")
        return self._publish(
            base, {name: [*retained_parts, self._write(base, name, df)]}
        )

    def reclaim(self, retained_commits: int = 0) -> None:
        """Delete data this instance wrote and superseded at least ``retained_commits`` commits ago.

        Older snapshots become unreadable. Data written by other runs is never deleted; use
        ``unused_folders`` to list it.
        """
        cutoff_version = self.snapshot().version - retained_commits
        for expired_path in [
            path
            for path, version in self._superseded_at.items()
            if version <= cutoff_version
        ]:
            fs, hadoop_path = files.locate(self.spark, expired_path)
            fs.delete(hadoop_path, True)
            self._written.discard(expired_path)
            self._superseded_at.pop(expired_path, None)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded or uncommitted directories, unreferenced by the latest commit.

        They are safe to delete while no job is writing to the table or reading an older snapshot.
        """
        all_parts = files.glob_paths(
            self.spark, f"{self.location}/{name}/{'[0-9a-f]' * 32}"
        )
        return sorted(set(all_parts) - set(self.snapshot().parts[name]))

    def _write(self, base: Snapshot, name: str, df: DataFrame) -> str:
        if sort_cols := base.sort_orders.get(name):
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        path = f"{self.location}/{name}/{uuid4().hex}"
        df.write.parquet(path)
        self._written.add(path)
        return path

    def _publish(
        self, base: Snapshot, parts: dict, **manifest_updates: dict
    ) -> Snapshot:
        self._check_catalog_can_show(base, parts)
        while True:
            latest = self.snapshot()
            for name in parts:
                if latest.parts.get(name) != base.parts.get(name):
                    raise ConcurrentModificationError(
                        f"{name} changed meanwhile; run the job again"
                    )
            manifest = {
                "version": latest.version + 1,
                "parts": {**latest.parts, **parts},
            }
            for section in ("schemas", "runs", "sort_orders"):
                manifest[section] = {
                    **getattr(latest, section),
                    **manifest_updates.get(section, {}),
                }
            manifest_path = (
                f"{self.location}/_manifests/{manifest['version']:010d}.json"
            )
            if files.publish_text(self.spark, manifest_path, json.dumps(manifest)):
                committed = Snapshot(self.spark, **manifest)
                superseded = {
                    path for name in parts for path in base.parts.get(name, [])
                }
                superseded.difference_update(*parts.values())
                self._superseded_at |= dict.fromkeys(
                    self._written & superseded, committed.version
                )
                self._show_in_catalog(committed, parts)
                return committed

    def _catalog_name(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def _check_catalog_can_show(
        self, base: Snapshot, updated_parts: Mapping[str, list[str]]
    ) -> None:
        if self.namespace is None:
            return
        for name, parts in updated_parts.items():
            if name not in base and self.spark.catalog.tableExists(
                self._catalog_name(name)
            ):
                raise ValueError(
                    f"{self.namespace} already has another table named {name}"
                )
            if len({urlsplit(part)[:2] for part in parts}) > 1:
                raise ValueError(
                    f"{name} would span two file systems; compact it first"
                )

    def _show_in_catalog(
        self, snapshot: Snapshot, updated_parts: Mapping[str, list[str]]
    ) -> None:
        """Create or alter the namespace's external tables to point at their new directories."""
        if self.namespace is None:
            return
        for name, parts in updated_parts.items():
            table = self._catalog_name(name)
            if self.spark.catalog.tableExists(table):
                statement = f"ALTER TABLE {table} SET"
            else:
                statement = f"CREATE TABLE {table} ({snapshot.schema(name).toDDL()}) USING parquet"
            paths = parts or [
                files.make_folder(self.spark, f"{self.location}/{name}/empty")
            ]
            self.spark.sql(
                f"{statement} LOCATION :path", {"path": _build_glob_pattern(paths)}
            )


def _build_glob_pattern(paths: list[str]) -> str:
    """Build a glob pattern matching exactly these paths, which must share a file system."""
    if len(paths) == 1:
        return paths[0]
    root = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return root + "{" + ",".join(path.removeprefix(root) for path in paths) + "}"
