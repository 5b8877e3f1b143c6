"""Check approximate sales queries and models against exact results and held-out outcomes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_matches_sql, to_multiset, make_df, fetch_sql_rows
from tillstone.plans.store import behaviour, extract, queries, sql
from tillstone.sources.tables import read_table

CUSTOMER_METRICS_SQL = f"""{sql.WITH_SALES}
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS total_sales
FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
"""

PURCHASE_HISTORY_SQL = """
SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '2024-07-01') AS past_orders,
    bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS bought_again
FROM store_raw WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING min(order_date) < '2024-07-01'
"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_ranks_are_within_one_percent(spark, data_dir):
    exact_ranks_sql = f"""{sql.WITH_SALES}
        SELECT customer_id, total_sales, rank() OVER (ORDER BY total DESC)
        FROM accounts WHERE customer_id IS NOT NULL AND total IS NOT NULL"""
    expected = sorted(fetch_sql_rows(data_dir, exact_ranks_sql))
    estimated = sorted(queries.approximate_customer_rank(spark, data_dir).collect())
    for actual, (*customer, rank) in zip(estimated, expected, strict=True):
        assert list(actual[:2]) == customer
        assert abs(actual.approx_rank - rank) <= 1 + len(expected) / 100


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    sales_by_year_sql = f"""{sql.WITH_SALES}
        SELECT year(order_date), list(sales ORDER BY sales)
        FROM lines WHERE isfinite(sales) GROUP BY 1"""
    sales_by_year = dict(fetch_sql_rows(data_dir, sales_by_year_sql))
    quantiles = queries.approximate_sales_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(sales_by_year)
    for year, percentile, count, value in quantiles:
        amounts = sales_by_year[year]
        tolerance = 1 + 0.001 * count
        assert count == len(amounts) and value in amounts
        min_rank = bisect_left(amounts, value) + 1
        max_rank = bisect_right(amounts, value)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_distinct_buyer_counts_are_exact_within_sketch_capacity(spark, data_dir):
    exact_counts_sql = """
        SELECT region, year(order_date)::INT AS order_year, count(*) AS raw_rows,
            count(DISTINCT customer_id) AS approx_customers,
            count(DISTINCT order_id) AS approx_orders
        FROM store_raw GROUP BY ALL"""
    assert_matches_sql(
        queries.approximate_distinct_buyers(spark, data_dir), data_dir, exact_counts_sql
    )


def test_clusters_include_every_customer_with_exact_rfm_metrics(spark, data_dir):
    clusters = queries.customer_clusters(spark, data_dir)
    assert_matches_sql(clusters.drop("cluster_no"), data_dir, CUSTOMER_METRICS_SQL)
    assert {row.cluster_no for row in clusters.collect()} <= {1, 2, 3, 4}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_clusters_are_compact_and_numbered_by_spending(spark, request, folder):
    rows = queries.customer_clusters(spark, request.getfixturevalue(folder)).collect()
    log_features = np.log1p(np.array([row[1:4] for row in rows]).clip(0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = np.array([row.cluster_no - 1 for row in rows])
    centroids = np.array(
        [scaled_features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster == labels).mean() > 0.97
    assert ((scaled_features - centroids[labels]) ** 2).sum() < 0.4 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_clusters_are_independent_of_row_order(spark, medium_dir):
    lines = queries.split_orders(spark, medium_dir)
    shuffled = lines.repartition(5, "product_id").sortWithinPartitions(desc("sales"))
    assert to_multiset(behaviour.cluster_customers(lines)) == to_multiset(
        behaviour.cluster_customers(shuffled)
    )


def test_customers_with_identical_features_share_one_cluster(spark):
    line = {"order_id": "1", "order_date": date(2024, 1, 1), "sales": 0.1}
    lines = make_df(
        spark, extract.EXTRACT_SCHEMA, [{**line, "customer_id": key} for key in "abc"]
    )
    assert [row.cluster_no for row in behaviour.cluster_customers(lines).collect()] == [
        1,
        1,
        1,
    ]


def test_every_customer_with_orders_before_cutoff_is_scored(spark, data_dir):
    scores = queries.repeat_buyer_score(spark, data_dir)
    assert_matches_sql(scores.drop("score"), data_dir, PURCHASE_HISTORY_SQL)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_scores_predict_repeat_buyers_without_data_leakage(spark, medium_dir):
    raw = read_table(spark, medium_dir, "store_raw")
    scores = behaviour.score_repeat_buyers(raw)
    pre_cutoff_scores = behaviour.score_repeat_buyers(
        raw.filter(col("order_date") < behaviour.DEFAULT_CUTOFF)
    )
    assert to_multiset(scores.drop("bought_again")) == to_multiset(
        pre_cutoff_scores.drop("bought_again")
    )

    labels, predictions = np.array(scores.select("bought_again", "score").collect()).T
    margins = predictions[labels == 1][:, None] - predictions[labels == 0]
    assert (np.sign(margins).mean() + 1) / 2 > 0.78
