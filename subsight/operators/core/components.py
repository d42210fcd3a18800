"""Connected components by alternating large-star and small-star passes.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of passes is logarithmic in component size, the number of edges never
grows, and a node's neighbors are always aggregated rather than collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.operators.core.joins import null_safe_join
from subsight.sources.scratch import materialize, replace_materialized


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component."""
    current_edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct(),
        "links",
    )
    while not _is_star_forest(current_edges):
        current_edges = replace_materialized(
            current_edges, _large_star(current_edges), "links"
        )
        current_edges = replace_materialized(
            current_edges, _small_star(current_edges), "links"
        )
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbors, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        null_safe_join(edges, _find_min_neighbors(edges), ["high"])
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has exactly one edge."""
    return (
        edges.select("high", F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("node") == F.col("high")) & (F.count("*") > 1)).alias(
                "unsettled"
            )
        )
        .filter("unsettled")
        .isEmpty()
    )
