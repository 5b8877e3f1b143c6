"""Declarative table constraints, validated in bulk over logs of incoming rows.

Parquet tables do not enforce constraints, so each one is checked with a query. A *log* holds a
table's incoming rows, with permissive types and four metadata columns: ``entry_no`` (unique,
lower is earlier), ``batch_id`` (the statement that submitted the row), ``received_at`` and
``omitted`` (the names of the columns the producer did not supply).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, count_if, expr, lit
from pyspark.sql.types import StructType

from tillstone.functions.dates import strict_date_sql
from tillstone.operators.combining import union_by_name
from tillstone.operators.joins import lookup

ENTRY_NO = "entry_no"
BATCH_ID = "batch_id"
RECEIVED_AT = "received_at"
OMITTED = "omitted"

ROW_RULES = ("required", "type", "value")
RULE_KINDS = (*ROW_RULES, "primary_key", "unique", "foreign_key")

_KEY = "_key"


@dataclass(frozen=True)
class ColumnSpec:
    """A column and its constraints. ``default``, ``check`` and ``unique_by`` are SQL expressions.

    ``parent`` declares a foreign key to that table's primary key, which must have the same name.
    """

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = True
    default: str | None = None
    check: str | None = None
    unique_by: str | None = None
    parent: str | None = None

    @property
    def log_type(self) -> str:
        """The widened type used in logs, which can hold values that do not fit the declared type."""
        if self.data_type.startswith("decimal"):
            return "decimal(18," + self.data_type.partition(",")[2]
        return {"date": "string", "int": "bigint"}.get(self.data_type, self.data_type)

    @property
    def stored_value(self) -> str:
        """SQL expression that casts the value to the declared type, or null if the cast fails."""
        if self.data_type == "date":
            return strict_date_sql(self.name)
        return f"try_cast({self.name} AS {self.data_type})"

    @property
    def is_omitted(self) -> str:
        """SQL predicate that is true if the column was omitted rather than explicitly null."""
        return f"({self.name} IS NULL AND array_contains({OMITTED}, '{self.name}') IS TRUE)"

    @property
    def faults(self) -> dict[str, str]:
        """SQL predicates that detect row-level violations, keyed by rule kind; never null."""
        conditions = {}
        if self.required:
            conditions["required"] = f"{self.name} IS NULL"
        if self.max_length is not None:
            conditions["type"] = f"(length({self.name}) > {self.max_length}) IS TRUE"
        elif self.log_type != self.data_type:
            conditions["type"] = (
                f"({self.name} IS NOT NULL AND {self.stored_value} IS NULL)"
            )
        if self.check:
            conditions["value"] = f"({self.check}) IS FALSE"
        return conditions


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered column definitions. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    def __getitem__(self, name: str) -> ColumnSpec:
        return {column.name: column for column in self.columns}[name]

    @property
    def primary_key(self) -> ColumnSpec:
        return self.columns[0]

    @property
    def keys(self) -> list[ColumnSpec]:
        """The primary key and the unique columns."""
        return [
            self.primary_key,
            *(column for column in self.columns if column.unique_by),
        ]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def log_ddl(self) -> str:
        data_ddl = ", ".join(
            f"{column.name} {column.log_type}" for column in self.columns
        )
        metadata_ddl = (
            f"{ENTRY_NO} bigint, {BATCH_ID} bigint, {RECEIVED_AT} timestamp_ntz"
        )
        return f"{metadata_ddl}, {data_ddl}, {OMITTED} array<string>"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def key_rule(self, key: ColumnSpec) -> str:
        """Return the kind of constraint violated by a duplicate in this key column."""
        return "primary_key" if key == self.primary_key else "unique"


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls."""

    def with_default(column: ColumnSpec) -> Column:
        default = f"cast({column.default} AS {column.log_type})"
        return expr(f"if({column.is_omitted}, {default}, {column.name})")

    return df.withColumns(
        {col.name: with_default(col) for col in spec.columns if col.default}
    )


def cast_to_table_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the table's columns cast to their declared types."""
    return df.selectExpr(
        *keep, *(f"{col.stored_value} AS {col.name}" for col in spec.columns)
    )


def is_malformed(spec: TableSpec, kinds: Sequence[str] = ROW_RULES) -> Column:
    """Return whether a row violates a required, type or value constraint. Never null."""
    return expr(
        " OR ".join(
            condition for _, _, condition in _row_violation_conditions(spec, kinds)
        )
        or "false"
    )


def as_violations(
    df: DataFrame,
    spec: TableSpec,
    kind: str | Column,
    column_name: str | Column,
    *extra_cols: Column,
) -> DataFrame:
    """Project log rows to the common violation report schema."""
    return df.select(
        lit(spec.name).alias("table_name"),
        ENTRY_NO,
        BATCH_ID,
        F.col(spec.primary_key.name).alias("row_key"),
        lit(kind).alias("rule_kind"),
        lit(column_name).alias("column_name"),
        *extra_cols,
    )


def row_violations(
    df: DataFrame, spec: TableSpec, kinds: Sequence[str] = ROW_RULES
) -> DataFrame:
    """Return one violation per row and failed required, type or value check, in a single scan."""
    checks = ", ".join(
        f"if({condition}, struct('{kind}', '{name}'), NULL)"
        for kind, name, condition in _row_violation_conditions(spec, kinds)
    )
    array_sql = (
        f"cast(array({checks}) AS array<struct<_kind: string, _column: string>>)"
    )
    exploded = df.filter(is_malformed(spec, kinds)).selectExpr(
        "*", f"inline({array_sql})"
    )
    return as_violations(
        exploded.dropna(subset="_kind"), spec, F.col("_kind"), F.col("_column")
    )


def find_orphans(
    df: DataFrame, foreign_key: ColumnSpec, parent: DataFrame
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in the parent table."""
    name = foreign_key.name
    return lookup(df.filter(F.col(name).isNotNull()), parent.select(name), name, "anti")


def find_duplicate_keys(
    df: DataFrame,
    key: ColumnSpec,
    existing: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose non-null key also appears in ``existing`` or on another row.

    Adds ``stored_copies``, ``copies`` (within ``df``, including the row itself), ``first_entry``
    and ``first_batch``. Duplicates are counted rather than joined pairwise, so a placeholder
    shared by millions of rows costs no more than any other value.
    """
    keyed = _with_unique_key(df, key)
    occurrences = [keyed.select(_KEY, ENTRY_NO, BATCH_ID)]
    if existing is not None:
        occurrences.append(_with_unique_key(existing, key).select(_KEY))
    key_stats = (
        union_by_name(occurrences)
        .groupBy(_KEY)
        .agg(
            count_if(F.col(ENTRY_NO).isNull()).alias("stored_copies"),
            count(ENTRY_NO).alias("copies"),
            F.min(ENTRY_NO).alias("first_entry"),
            F.min(BATCH_ID).alias("first_batch"),
        )
        .filter("copies > 0 AND copies + stored_copies > 1")
    )
    sample_source = None if sample_from is None else _with_unique_key(sample_from, key)
    return lookup(keyed, key_stats, _KEY, sample_from=sample_source).drop(_KEY)


def find_first_occurrences(
    df: DataFrame, key: ColumnSpec, existing: DataFrame
) -> DataFrame:
    """Return each ``entry_no`` whose key is null, or absent from ``existing`` and earlier rows.

    Uses a single aggregate and no join, so hot keys need neither sampling nor salting.
    """
    null_key_group = f"if({key.name} IS NULL, {ENTRY_NO}, NULL) AS _alone"
    incoming = df.selectExpr(
        f"{key.unique_by or key.name} AS {_KEY}", ENTRY_NO, null_key_group
    )
    grouped = union_by_name(
        [incoming, _with_unique_key(existing, key).select(_KEY)]
    ).groupBy(_KEY, "_alone")
    is_new = bool_and(F.col(ENTRY_NO).isNotNull()).alias("is_free")
    return (
        grouped.agg(F.min(ENTRY_NO).alias(ENTRY_NO), is_new)
        .filter("is_free")
        .select(ENTRY_NO)
    )


def batch_violations(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the violations each batch would cause if appended to ``existing`` on its own.

    Foreign keys are only checked if the referenced table is in ``parents``.
    """
    violations = [row_violations(df, spec)]
    for key in spec.keys:
        keyed = _with_unique_key(df, key)
        existing_keys = _with_unique_key(existing, key).select(_KEY)
        duplicates = keyed.groupBy(_KEY, BATCH_ID).count().filter("count > 1")
        conflicts = {
            "stored": lookup(
                keyed,
                existing_keys.distinct() if key.unique_by else existing_keys,
                _KEY,
                "semi",
            ),
            "repeated": lookup(keyed, duplicates, [_KEY, BATCH_ID], "semi"),
        }
        for reason, conflicting in conflicts.items():
            detail = lit(reason).alias("problem")
            violations.append(
                as_violations(conflicting, spec, spec.key_rule(key), key.name, detail)
            )
    for foreign_key in spec.foreign_keys:
        if foreign_key.parent in parents:
            orphans = find_orphans(df, foreign_key, parents[foreign_key.parent])
            violations.append(
                as_violations(orphans, spec, "foreign_key", foreign_key.name)
            )
    return union_by_name(violations)


def _row_violation_conditions(
    spec: TableSpec, kinds: Sequence[str]
) -> list[tuple[str, str, str]]:
    return [
        (kind, column.name, condition)
        for column in spec.columns
        for kind, condition in column.faults.items()
        if kind in kinds
    ]


def _with_unique_key(df: DataFrame, key: ColumnSpec) -> DataFrame:
    with_key = df.filter(f"{key.name} IS NOT NULL")
    return with_key.selectExpr("*", f"{key.unique_by or key.name} AS {_KEY}")
