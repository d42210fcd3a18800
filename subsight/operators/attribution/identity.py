"""Identity resolution over the many-to-many links between customers and persons (web visitors)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import all_not_null
from subsight.operators.core.components import find_connected_components
from subsight.operators.core.joins import null_safe_join
from subsight.operators.orders.sequence import filter_dated_orders
from subsight.sources.scratch import materialize


def get_identity_links(identity_map: DataFrame) -> DataFrame:
    """Return the distinct customer-person links where both IDs are non-null."""
    link_columns = ("customer_id", "person_id")
    return (
        identity_map.filter(all_not_null(*link_columns))
        .select(*link_columns)
        .distinct()
    )


def filter_buyer_links(identity_map: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter the identity map to customers with an order history."""
    buyers = filter_dated_orders(orders).select("customer_id").distinct()
    return null_safe_join(identity_map, buyers, ["customer_id"])


def identity_clusters(identity_map: DataFrame) -> DataFrame:
    """Assign each customer to a cluster of customers connected through shared persons.

    The cluster ID is its minimum customer ID. Each person is represented by their minimum customer
    ID, so a person shared by n customers adds n - 1 edges rather than one per pair.
    """
    customer_links = identity_map.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "person_id"
    )
    representatives = (
        customer_links.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.min("customer_id").alias("host"))
    )
    links = materialize(
        null_safe_join(
            customer_links.distinct(), representatives, ["person_id"], "left"
        ),
        "links",
    )
    components = find_connected_components(
        links, "customer_id", "host"
    ).withColumnRenamed("node", "customer_id")
    customers = materialize(
        links.groupBy("customer_id")
        .agg(
            F.count("person_id").alias("own_persons"),
            F.count_if(F.col("host") == F.col("customer_id")).alias("hosted_persons"),
        )
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("root", "customer_id")),
        "customers",
    )
    cluster_sizes = customers.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_customers"),
        F.sum("hosted_persons").alias("cluster_persons"),
    )
    return null_safe_join(customers, cluster_sizes, ["cluster_id"]).select(
        "customer_id",
        "cluster_id",
        "cluster_customers",
        "cluster_persons",
        "own_persons",
    )
