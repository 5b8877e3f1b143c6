"""Identity resolution: find the customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillstone.functions.text import normalize_text
from tillstone.operators.components import component_roots
from tillstone.operators.joins import lookup
from tillstone.sources.scratch import materialize

_MATCH_COLUMNS = ["name", "city", "postal_code"]


def resolve_identities(customer_rows: DataFrame) -> DataFrame:
    """Return each id with its group's smallest id (``person_id``) and size (``id_count``).

    Two ids are linked if they share a match key (normalized name, city and postal code), and each
    connected component is one person. Ids that share a key are linked to the smallest of them
    rather than pairwise, so the edge count is at most linear in the row count.
    """
    customers = materialize(
        customer_rows.dropna(subset="customer_id")
        .select(
            "customer_id", col("customer_name").alias("name"), "city", "postal_code"
        )
        .distinct()
        .withColumn("name", normalize_text(col("name")))
    )
    candidates = customers.dropna().filter(col("name") != "")
    shared_keys = (
        candidates.groupBy(_MATCH_COLUMNS)
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(candidates, shared_keys, _MATCH_COLUMNS).select(
        "customer_id", "first_id"
    )
    members = component_roots(edges).toDF("customer_id", "person_id")

    component_sizes = members.groupBy("person_id").agg(
        (count("*") + 1).alias("id_count")
    )
    linked_ids = lookup(members, component_sizes, "person_id").unionByName(
        component_sizes.withColumn("customer_id", col("person_id"))
    )
    customer_ids = customers.select("customer_id").distinct()
    return customer_ids.join(linked_ids, "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("id_count", lit(1)).alias("id_count"),
    )
