"""Customer purchase behaviour models, trained on order lines aggregated per customer."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillstone.functions.money import to_decimal, shown
from tillstone.sources.scratch import materialize

DEFAULT_CUTOFF = date(2024, 7, 1)

_RFM_COLUMNS = ("recency_days", "order_count", "total_sales")
_POINTS_PER_TASK = 200_000


def cluster_customers(
    lines: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) using k-means.

    Features are log-transformed and scaled to unit variance so that a few very large accounts
    do not dominate the clusters. ``cluster_no`` 1 is the lowest-spending cluster.
    """
    customers = _compute_rfm(lines)
    log_features = [log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS]
    customer_count, means, stddevs = customers.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if customer_count < 2:
        return customers.withColumn("cluster_no", lit(1))

    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Seeded initialization picks centroids by row position, so row order must be deterministic.
    partitioned = features_df.repartition(
        customer_count // _POINTS_PER_TASK + 1, "customer_id"
    )
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.005)
    model = k_means.fit(partitioned.sortWithinPartitions("customer_id"))
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    cluster_no = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *customers.columns, cluster_no.alias("cluster_no")
    )


def score_repeat_buyers(
    extract: DataFrame, cutoff: date = DEFAULT_CUTOFF, months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``months`` after the cutoff.

    A logistic regression is trained with the cutoff shifted back by the same period, so its
    labels are already known. Data on or after the cutoff does not leak into ``score``;
    ``bought_again`` holds the actual outcome for evaluation.
    """
    orders = extract.select("customer_id", "order_id", "order_date").dropna(
        subset=["customer_id", "order_date"]
    )
    scoring_cutoff = lit(cutoff)
    cutoffs = {"then": add_months(scoring_cutoff, -months), "now": scoring_cutoff}
    histories = materialize(_build_customer_histories(orders, cutoffs, months))

    def get_features(period: str) -> DataFrame:
        existing = histories.select("customer_id", f"{period}.*").dropna(
            subset="days_since_last"
        )
        return existing.withColumn("features", _build_feature_vector())

    training_df = get_features("then").withColumn(
        "label", col("bought_again").cast("double")
    )
    sample_count, positive_count = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    customers = get_features("now")
    if 0 < positive_count < sample_count:
        customers = (
            LogisticRegression(regParam=0.01).fit(training_df).transform(customers)
        )
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((positive_count + 1) / (sample_count + 2))
    return customers.select(
        "customer_id", "past_orders", "bought_again", F.round(score, 6).alias("score")
    )


def _compute_rfm(lines: DataFrame) -> DataFrame:
    customers = materialize(
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            zeroifnull(shown(F.sum(to_decimal(col("sales"))))).alias("total_sales"),
        )
    )
    last_order_day = unix_date("last_day")
    max_order_day = lit(customers.agg(F.max(last_order_day)).first()[0])
    with_recency = customers.withColumn("recency_days", max_order_day - last_order_day)
    return with_recency.select("customer_id", *_RFM_COLUMNS)


def _build_customer_histories(
    orders: DataFrame, cutoffs: dict[str, Column], months: int
) -> DataFrame:
    """Build one struct per customer and cutoff, holding pre-cutoff features and the label."""
    order_date = col("order_date")
    order_aggs, customer_aggs = [], []
    for period, cutoff in cutoffs.items():
        age_days = when(order_date < cutoff, datediff(cutoff, order_date))
        in_label_window = (order_date >= cutoff) & (
            order_date < add_months(cutoff, months)
        )
        min_age_col, max_age_col, label_col = (
            f"{period}_{suffix}" for suffix in ("newest", "oldest", "again")
        )
        order_aggs += [
            F.min(age_days).alias(min_age_col),
            F.max(age_days).alias(max_age_col),
        ]
        order_aggs += [bool_or(in_label_window).alias(label_col)]
        has_order_id = col("order_id").isNotNull()
        history = struct(
            count_if(has_order_id & col(min_age_col).isNotNull()).alias("past_orders"),
            count_if(has_order_id & (col(min_age_col) <= 365)).alias(
                "orders_last_year"
            ),
            F.min(min_age_col).alias("days_since_last"),
            F.max(max_age_col).alias("days_since_first"),
            bool_or(label_col).alias("bought_again"),
        )
        customer_aggs.append(history.alias(period))
    by_order = orders.groupBy("customer_id", "order_id").agg(*order_aggs)
    return by_order.groupBy("customer_id").agg(*customer_aggs)


def _build_feature_vector() -> Column:
    feature_cols = (
        "past_orders",
        "orders_last_year",
        "days_since_last",
        "days_since_first",
    )
    return array_to_vector(array(*map(log1p, feature_cols)))
