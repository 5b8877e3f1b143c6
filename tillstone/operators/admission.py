"""Validate incoming rows against table constraints, per row or per batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    BATCH_ID,
    ENTRY_NO,
    TableSpec,
    as_violations,
    batch_violations,
    find_first_occurrences,
    is_malformed,
    find_orphans,
    find_duplicate_keys,
)
from tillstone.operators.joins import lookup
from tillstone.sources.scratch import materialize

ACCEPTED = "accepted"


class BatchValidationResult(NamedTuple):
    """Per-batch ``verdicts``, the ``accepted`` batches' log rows, and all ``violations``."""

    verdicts: DataFrame
    accepted: DataFrame
    violations: DataFrame


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Validate each row and add a ``verdict`` column, materializing the result with ``persist``.

    The first matching verdict applies: ``malformed``, ``orphan``, ``duplicate``, ``accepted``. A
    row is a duplicate if one of its keys is in ``existing`` or on an earlier row that is neither
    malformed nor orphaned, so an invalid row never blocks its later correction. The checks
    shuffle only keys.
    """
    malformed = df.filter(is_malformed(spec)).select(
        ENTRY_NO, lit(True).alias("is_malformed")
    )
    orphans = (
        find_orphans(df, key, parents[key.parent]).select(ENTRY_NO)
        for key in spec.foreign_keys
    )
    verdict = when(bool_or("is_malformed"), "malformed").otherwise("orphan")
    invalid = persist(
        union_by_name([malformed, *orphans])
        .groupBy(ENTRY_NO)
        .agg(verdict.alias("verdict"))
    )

    candidates = df.join(invalid, ENTRY_NO, "anti")
    first_seen = union_by_name(
        find_first_occurrences(candidates, key, existing) for key in spec.keys
    )
    accepted = (
        first_seen.groupBy(ENTRY_NO).count().filter(col("count") >= len(spec.keys))
    )
    verdicts = union_by_name(
        [invalid, accepted.select(ENTRY_NO, lit(ACCEPTED).alias("verdict"))]
    )
    return persist(df.join(verdicts, ENTRY_NO, "left").fillna({"verdict": "duplicate"}))


def validate_batches(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
) -> BatchValidationResult:
    """Accept or reject each batch as a whole.

    The verdict is ``invalid`` if the batch violates a constraint on its own, ``conflict`` if it
    shares a key with an earlier batch that is not invalid, and ``appended`` otherwise.
    """
    errors = materialize(batch_violations(df, spec, existing, parents))
    valid = lookup(df, errors.select(BATCH_ID).distinct(), BATCH_ID, "anti")
    is_later_batch = col(BATCH_ID) > col("first_batch")
    conflicts = union_by_name(
        as_violations(
            find_duplicate_keys(valid, key, sample_from=df).filter(is_later_batch),
            spec,
            spec.key_rule(key),
            key.name,
        )
        for key in spec.keys
    )
    violations = union_by_name(
        [
            errors.withColumn("verdict", lit("invalid")),
            materialize(conflicts).withColumn("verdict", lit("conflict")),
        ]
    )
    bad_entry = when(col("verdict") == "invalid", col(ENTRY_NO))
    rejected = violations.groupBy(BATCH_ID, "verdict").agg(
        count_distinct(bad_entry).alias("bad")
    )
    verdicts = (
        df.groupBy(BATCH_ID)
        .agg(count("*").alias("row_count"))
        .join(rejected, BATCH_ID, "left")
        .select(
            BATCH_ID,
            "row_count",
            zeroifnull("bad").alias("bad_rows"),
            coalesce("verdict", lit("appended")).alias("verdict"),
        )
    )
    accepted = lookup(df, violations.select(BATCH_ID).distinct(), BATCH_ID, "anti")
    return BatchValidationResult(verdicts, accepted, violations)
