"""Tests for atomic multi-table commits and materializing intermediate results to shared storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from tests.support import to_multiset, make_df, write_parquet
from tillstone.session import run_concurrently
from tillstone.sources.database import (
    ConcurrentModificationError,
    Database,
    IdempotencyKey,
)
from tillstone.sources.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    temporary_tables,
    unique_name,
)


@pytest.fixture
def database(spark, tmp_path):
    db = Database.named(spark, unique_name("test"), str(tmp_path / "a base"))
    db.create_tables({name: StructType.fromDDL("n int") for name in "ab"})
    return db


def read_table_by_name(database, table):
    return database.spark.table(f"{database.namespace}.{table}")


def test_new_tables_are_typed_and_empty(database):
    for table in (database.table("a"), read_table_by_name(database, "a")):
        assert table.dtypes == [("n", "int")]
        assert table.isEmpty()


def test_append_resolves_columns_by_position_and_updates_catalog_table(spark, database):
    for text in "12":
        database.commit(
            database.snapshot(), {"a": make_df(spark, "other string", [(text,)])}
        )
    assert (
        to_multiset(database.table("a"))
        == to_multiset(read_table_by_name(database, "a"))
        == to_multiset([(1,), (2,)])
    )


def test_failed_write_leaves_all_tables_unchanged(spark, database):
    run_key = IdempotencyKey("load", "july")
    failing_df = spark.range(1).select(raise_error("disk lost").cast("int"))
    with pytest.raises(PySparkException, match="disk lost"):
        database.commit(
            database.snapshot(), {"a": spark.range(3)}, {"b": failing_df}, run_key
        )
    assert database.table("a").isEmpty()
    assert not database.snapshot().has_applied(run_key)


def test_snapshot_is_isolated_from_later_commits(spark, database):
    snapshot = database.commit(database.snapshot(), {"a": spark.range(3)})
    database.commit(snapshot, replace={"a": spark.range(1)})
    assert (snapshot.table("a").count(), database.table("a").count()) == (3, 1)


def test_rejects_commit_on_stale_snapshot(spark, database):
    stale_snapshot = database.snapshot()
    database.commit(stale_snapshot, {"a": spark.range(1)})
    with pytest.raises(ConcurrentModificationError):
        database.commit(stale_snapshot, {"a": spark.range(5)})
    assert database.table("a").count() == 1


def test_concurrent_commits_to_different_tables_do_not_conflict(spark, database):
    snapshot, names = database.snapshot(), "abcdef"
    run_concurrently(
        spark, lambda name: database.commit(snapshot, {name: spark.range(2)}), names
    )
    assert [read_table_by_name(database, name).count() for name in names] == [2] * len(
        names
    )
    assert [database.table(name).count() for name in names] == [2] * len(names)


def test_reopened_database_restores_tables_and_applied_runs(spark, database):
    database.commit(
        database.snapshot(),
        {"a": spark.range(3)},
        run=IdempotencyKey("load", "july", step=1),
    )
    reopened = Database.named(spark, unique_name("test"), database.location)
    assert read_table_by_name(reopened, "a").count() == 3
    applied = [
        reopened.snapshot().has_applied(IdempotencyKey("load", "july", step))
        for step in range(3)
    ]
    assert applied == [True, True, False]


def test_namespace_cannot_be_opened_at_another_location(spark, database, tmp_path):
    with pytest.raises(ValueError, match="already lies at"):
        Database.named(spark, database.namespace, str(tmp_path / "elsewhere"))


def test_commit_does_not_overwrite_externally_created_table(spark, database):
    spark.range(2).write.saveAsTable(f"{database.namespace}.theirs")
    with pytest.raises(ValueError, match="another table"):
        database.commit(database.snapshot(), {"theirs": spark.range(5)})
    assert read_table_by_name(database, "theirs").count() == 2


def test_existing_data_is_read_in_place_and_never_changed(spark, database, tmp_path):
    source = write_parquet(tmp_path / "given.parquet", "n int", [(7,)])
    original_bytes = Path(source).read_bytes()
    snapshot = database.create_tables({"c": StructType.fromDDL("n int")}, {"c": source})
    database.commit(snapshot, {"c": spark.range(1)})
    assert to_multiset(read_table_by_name(database, "c")) == to_multiset([(0,), (7,)])
    assert Path(source).read_bytes() == original_bytes


def test_compaction_preserves_rows(spark, database):
    for _ in range(3):
        database.commit(database.snapshot(), {"a": spark.range(2)})
    compacted = database.compact("a").table("a")
    assert (compacted.count(), len(compacted.inputFiles())) == (6, 1)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize_temp:
        file = Path(urlparse(materialize_temp(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_reclaim_retains_directories_from_recent_commits_and_other_writers(
    spark, database
):
    def overwrite_table(writer: Database) -> str:
        return writer.commit(writer.snapshot(), replace={"a": spark.range(1)}).parts[
            "a"
        ][0]

    other_writer_dir = overwrite_table(Database(spark, database.location))
    _, recent_dir, _ = (overwrite_table(database) for _ in range(3))
    database.reclaim(retained_commits=1)
    assert database.unused_folders("a") == sorted([other_writer_dir, recent_dir])
    database.reclaim()
    assert database.unused_folders("a") == [other_writer_dir]
    assert database.table("a").count() == 1


def test_only_materialized_tables_can_be_released(spark):
    table = materialize(spark.range(3))
    table_dir = Path(urlparse(table.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(table_dir)))
    release(table)
    assert not table_dir.exists()
