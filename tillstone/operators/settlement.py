"""Resolve transactions in parallel, with the same outcomes as serial execution.

A transaction is a set of *claims*, at most one per resource, that share a sequence number
(``turn``). A claim on the resource (``kind``, ``resource``) is satisfied if the amount consumed by
earlier successful transactions is between ``at_least`` and ``at_most``, inclusive. A transaction
succeeds if all its claims are satisfied, and then consumes each claim's ``amount``. This models
limited stock, unique keys, and rows that must already exist.

The amount consumed before a transaction has a lower bound (earlier transactions known to succeed)
and an upper bound (those plus the earlier ones still pending). Each pass computes both bounds for
all claims and resolves every transaction whose outcome they determine, which always includes the
earliest. Long dependency chains would need one pass per transaction. So when convergence slows,
pending transactions are grouped into connected components, linked by contended resources, and the
components are replayed in parallel. If a component is too large for one task, only its earliest
transactions are replayed, and the rest return to the bounds passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, expr, lit, when

from tillstone.operators.combining import union_by_name
from tillstone.operators.components import component_roots
from tillstone.operators.joins import lookup
from tillstone.operators.slicing import SLICE, running_totals, slice_hot_groups
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize, release
from tillstone.sources.shipping import ship_code

CLAIM_COLUMNS = ("turn", "kind", "resource", "amount", "at_least", "at_most")
REPLAY_LIMIT = 200_000

_RESOURCE = ["kind", "resource"]
_MUST_HOLD = "at_least <= 0 AND pending <= at_most"
_CANNOT_HOLD = "at_most < 0 OR pending < at_least"
_OUTCOMES = pa.schema({"turn": pa.int64(), "succeeds": pa.bool_()})
_OUTCOMES_AT_ONCE = 10_000


def find_failed_claims(
    claims: DataFrame, replay_limit: int = REPLAY_LIMIT
) -> DataFrame:
    """Return the claims that would fail under serial execution, rolling back their transactions.

    ``replay_limit`` is the maximum number of claims replayed per component in one pass.
    Transaction outcomes are resolved first, and each claim is then checked against the amount
    consumed by successful transactions. The result is therefore independent of the limit and of
    how each transaction was resolved.
    """
    claims = materialize(claims)
    contended_df = slice_hot_groups(
        materialize(_filter_contended_claims(claims)), _RESOURCE, [col("turn")]
    )
    resolved_df = lookup(
        contended_df,
        _find_failed_transactions(contended_df, replay_limit),
        "turn",
        "left",
    )
    amounts = {"taken": when(col("succeeds").isNull(), col("amount"))}
    totals_df = running_totals(resolved_df, _RESOURCE, [col("turn")], amounts)
    return totals_df.filter("taken NOT BETWEEN at_least AND at_most").select(
        *CLAIM_COLUMNS
    )


def _find_failed_transactions(claims: DataFrame, replay_limit: int) -> DataFrame:
    pending_df = _with_bounds(claims.withColumn("succeeds", lit(False)))
    pending_count = pending_df.count()
    outcome_dfs = []
    use_replay = False
    while True:
        if use_replay:
            outcomes_df = _decide_by_replay(pending_df, pending_count, replay_limit)
        else:
            outcomes_df = materialize(_decide_by_bounds(pending_df))
        outcome_dfs.append(outcomes_df)
        if use_replay and pending_count <= replay_limit:
            break
        joined_df = lookup(pending_df, outcomes_df, "turn", "left", sample_from=claims)
        previous_df = pending_df
        pending_df = _with_bounds(joined_df.filter("succeeds IS NOT FALSE"))
        release(previous_df)
        previous_count = pending_count
        pending_count = pending_df.count()
        if pending_count == 0:
            break
        use_replay = not use_replay and (
            pending_count <= replay_limit or 2 * pending_count > previous_count
        )
    release(pending_df)
    return union_by_name(outcome_dfs).filter(~col("succeeds"))


def _filter_contended_claims(claims: DataFrame) -> DataFrame:
    """Exclude resources whose claims are all satisfied regardless of which transactions succeed."""
    capacity = F.min(col("at_most") + col("amount"))
    can_fail = (F.sum("amount") > capacity) | (F.max("at_least") > 0)
    contended_df = (
        claims.groupBy(*_RESOURCE).agg(can_fail.alias("can_fail")).filter("can_fail")
    )
    return lookup(claims, contended_df, _RESOURCE, "semi")


def _with_bounds(claims: DataFrame) -> DataFrame:
    """Return the unresolved claims, with their limits reduced by the amount already consumed.

    ``pending`` is the total amount of earlier unresolved claims on the same resource.
    """
    succeeds = expr("succeeds IS TRUE")
    amount, consumed = col("amount"), col("taken")
    amounts = {"taken": when(succeeds, amount), "pending": when(~succeeds, amount)}
    pending_df = running_totals(claims, _RESOURCE, [col("turn")], amounts).filter(
        ~succeeds
    )
    net_limits = {
        "at_least": col("at_least") - consumed,
        "at_most": col("at_most") - consumed,
    }
    return materialize(pending_df.withColumns(net_limits).drop("taken", "succeeds"))


def _decide_by_bounds(pending_df: DataFrame) -> DataFrame:
    """Resolve the transactions whose outcome does not depend on earlier pending transactions."""
    outcomes_df = pending_df.groupBy("turn").agg(
        bool_and(expr(_MUST_HOLD)).alias("succeeds"),
        bool_or(expr(_CANNOT_HOLD)).alias("fails"),
    )
    return outcomes_df.filter("succeeds OR fails").drop("fails")


def _decide_by_replay(pending_df: DataFrame, count: int, limit: int) -> DataFrame:
    """Replay each component's earliest transactions and return the materialized outcomes.

    At most ``limit`` claims are replayed per component.
    """
    components_df = _with_components(pending_df.drop(SLICE))
    if count <= limit:
        # No component can exceed the limit, so none needs truncating.
        outcomes_df = materialize(_replay(components_df))
        release(components_df)
        return outcomes_df
    oversized_df = components_df.groupBy("group").count().filter(col("count") > limit)
    oversized_claims_df = materialize(
        lookup(components_df.select("group", "turn"), oversized_df, "group", "semi")
    )
    sliced_df = slice_hot_groups(oversized_claims_df, ["group"], [col("turn")])
    indexed_df = running_totals(sliced_df, ["group"], [col("turn")], {"place": lit(1)})
    cutoffs_df = indexed_df.filter(col("place") == limit).select(
        "group", col("turn").alias("cut")
    )
    earliest_df = lookup(components_df, cutoffs_df, "group", "left").filter(
        "cut IS NULL OR turn < cut"
    )
    outcomes_df = materialize(_replay(earliest_df))
    release(components_df)
    release(oversized_claims_df)
    return outcomes_df


def _with_components(pending_df: DataFrame) -> DataFrame:
    """Add each claim's connected component id as ``group`` and materialize the result.

    The id is the lowest ``turn`` among the transactions linked by contended resources.
    """
    contended_df = (
        pending_df.groupBy(*_RESOURCE)
        .agg(
            F.min("turn").alias("first_turn"),
            bool_and(expr(_MUST_HOLD)).alias("suffices"),
        )
        .filter("NOT suffices")
    )
    edges_df = lookup(pending_df, contended_df, _RESOURCE).select("turn", "first_turn")
    components_df = lookup(
        pending_df, component_roots(edges_df).toDF("turn", "group"), "turn", "left"
    )
    return materialize(components_df.withColumn("group", coalesce("group", "turn")))


def _replay(claims: DataFrame) -> DataFrame:
    spark = claims.sparkSession
    ship_code(spark)
    partitioned_df = claims.select("group", *CLAIM_COLUMNS).repartition(
        shuffle_partitions(spark), "group"
    )
    sorted_df = partitioned_df.sortWithinPartitions("group", "turn")
    return sorted_df.mapInArrow(_replay_transactions, "turn bigint, succeeds boolean")


def _replay_transactions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    txn_ids, outcomes = [], []
    for _, component_rows in groupby(rows, key=itemgetter(0)):
        consumed: dict[tuple, int] = {}
        for txn_id, txn_claims in groupby(component_rows, key=itemgetter(1)):
            succeeds, staged_updates = True, {}
            for _, _, kind, resource, amount, at_least, at_most in txn_claims:
                prior_total = consumed.get((kind, resource), 0)
                succeeds &= at_least <= prior_total <= at_most
                staged_updates[kind, resource] = prior_total + amount
            if succeeds:
                consumed.update(staged_updates)
            txn_ids.append(txn_id)
            outcomes.append(succeeds)
        if len(txn_ids) >= _OUTCOMES_AT_ONCE:
            yield pa.record_batch([txn_ids, outcomes], _OUTCOMES)
            txn_ids, outcomes = [], []
    yield pa.record_batch([txn_ids, outcomes], _OUTCOMES)
