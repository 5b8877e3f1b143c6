"""Tests for materializing partitioned intermediate tables."""

from __future__ import annotations

from pyspark.sql.functions import col, when

from tests.support import to_multiset, counting_work
from tillstone.sources.scratch import materialize_partitioned


def test_partitions_rows_without_sorting_and_treats_null_flags_as_false(spark):
    id_col = col("id")
    flags = {"is_even": id_col % 2 == 0, "is_early": when(id_col < 4, True)}
    with counting_work(spark) as write_metrics:
        read_partition = materialize_partitioned(
            spark.range(100, numPartitions=1).withColumns(flags), [*flags]
        )
    with counting_work(spark) as read_metrics:
        assert to_multiset(read_partition("is_early", True)) == to_multiset(
            zip(range(4))
        )
    assert (write_metrics.peak_memory, read_metrics.rows_read) == (0, 4)
    assert to_multiset(read_partition("is_early", False)) == to_multiset(
        zip(range(4, 100))
    )
    assert to_multiset(read_partition("is_even", False)) == to_multiset(
        zip(range(1, 100, 2))
    )
