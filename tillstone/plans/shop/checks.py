"""Data quality checks that report constraint violations in incoming rows without modifying tables.

``logs`` and ``stored`` map table names to DataFrames. The checks ignore batch boundaries and
report every row with a duplicate key, including the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, lit, when

from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    ENTRY_NO,
    ROW_RULES,
    RULE_KINDS,
    TableSpec,
    apply_defaults,
    as_violations,
    find_orphans,
    row_violations,
    find_duplicate_keys,
)
from tillstone.operators.profiling import row_counts
from tillstone.plans.shop.schema import CUSTOMERS, SPECS, Tables
from tillstone.sources.tables import overwrite


def find_invalid_values(
    logs: Tables, rule_kinds: Sequence[str] = ROW_RULES
) -> DataFrame:
    """Return values that violate a required, type or value constraint after applying defaults."""
    return union_by_name(
        row_violations(apply_defaults(log, spec), spec, rule_kinds)
        for spec, log in _with_specs(logs)
    )


def find_primary_key_violations(logs: Tables, stored: Tables) -> DataFrame:
    """Return rows with a ``missing``, ``stored`` or ``repeated`` key, and its ``copies`` count."""
    problem = (
        when(F.col("stored_copies") > 0, "stored")
        .otherwise("repeated")
        .alias("problem")
    )
    missing = lit("missing").alias("problem")
    violations = []
    for spec, log in _with_specs(logs):
        key = spec.primary_key
        duplicates = find_duplicate_keys(log, key, stored[spec.name])
        null_keys = log.filter(F.col(key.name).isNull())
        violations.append(
            as_violations(
                duplicates, spec, "primary_key", key.name, problem, F.col("copies")
            )
        )
        violations.append(
            as_violations(null_keys, spec, "primary_key", key.name, missing)
        )
    return union_by_name(violations)


def find_duplicate_emails(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Return incoming customers whose email is stored or duplicated in the log, ignoring case."""
    return find_duplicate_keys(log, CUSTOMERS["email"], customers).select(
        ENTRY_NO,
        "customer_id",
        "email",
        F.col("stored_copies").alias("stored_matches"),
        (F.col("copies") - 1).alias("incoming_matches"),
    )


def find_foreign_key_violations(logs: Tables, stored: Tables) -> DataFrame:
    """Return foreign keys that match no stored or incoming parent row, as ``missing_id``."""
    violations = []
    for spec, log in _with_specs(logs):
        for key in spec.foreign_keys:
            parents = [
                tables[key.parent] for tables in (stored, logs) if key.parent in tables
            ]
            parent_keys = union_by_name(
                parent.select(key.name) for parent in parents
            ).distinct()
            missing_id = F.col(key.name).alias("missing_id")
            orphans = find_orphans(log, key, parent_keys)
            violations.append(
                as_violations(orphans, spec, "foreign_key", key.name, missing_id)
            )
    return union_by_name(violations)


def find_all_violations(logs: Tables, stored: Tables) -> DataFrame:
    """Return all constraint violations, identified by table, rule and row key."""
    unique_key_violations = (
        as_violations(
            find_duplicate_keys(log, key, stored[spec.name]), spec, "unique", key.name
        )
        for spec, log in _with_specs(logs)
        for key in spec.keys[1:]
    )
    return union_by_name(
        [
            find_invalid_values(logs),
            find_primary_key_violations(logs, stored),
            *unique_key_violations,
            find_foreign_key_violations(logs, stored),
        ]
    )


def find_stored_violations(stored: Tables) -> DataFrame:
    """Return constraint violations within the stored tables.

    Stored rows are loaded without validation, so run this check after a migration.
    """

    def to_log(spec: TableSpec, table: DataFrame) -> DataFrame:
        return table.selectExpr(
            f"{spec.primary_key.name} AS entry_no",
            "0 AS batch_id",
            "NULL AS received_at",
            *(
                f"cast({col.name} AS {col.log_type}) AS {col.name}"
                for col in spec.columns
            ),
            "cast(array() AS array<string>) AS omitted",
        )

    logs = {spec.name: to_log(spec, table) for spec, table in _with_specs(stored)}
    empty_tables = {name: table.limit(0) for name, table in stored.items()}
    return find_all_violations(logs, empty_tables).select(
        "table_name", "row_key", "rule_kind", "column_name"
    )


def audit(logs: Tables, stored: Tables, output_dir: str) -> DataFrame:
    """Write ``output_dir/violations`` and return failing row counts per table and rule kind."""
    report = overwrite(find_all_violations(logs, stored), f"{output_dir}/violations")
    group_keys = ["table_name", "rule_kind"]
    failing_counts = report.groupBy(*group_keys).agg(
        count_distinct(ENTRY_NO).alias("rows_failing")
    )
    checked_counts = row_counts(logs, "table_name").select(
        "table_name",
        explode(lit(list(RULE_KINDS))).alias("rule_kind"),
        F.col("row_count").alias("rows_checked"),
    )
    return checked_counts.join(failing_counts, group_keys, "left").fillna(
        {"rows_failing": 0}
    )


def _with_specs(logs: Tables) -> Iterator[tuple[TableSpec, DataFrame]]:
    return ((SPECS[name], log) for name, log in logs.items())
