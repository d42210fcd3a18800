"""Sequence each customer's orders chronologically."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import all_not_null
from subsight.operators.core.scan import (
    CHUNK_COLUMN,
    RunningAggregate,
    ChunkedTimeline,
    running_max,
    running_sum,
)

# order_id breaks ties between orders with the same timestamp.
ORDER_SORT_KEYS = ("order_created_ts", "order_id")
PRIOR_ORDER_COLUMNS = ("prior_order_id", "prior_order_created_ts")
ORDER_AND_PRIOR_COLUMNS = (
    "order_id",
    "customer_id",
    "order_created_ts",
    *PRIOR_ORDER_COLUMNS,
)


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null customer id and timestamp, which sequencing requires."""
    return orders.filter(all_not_null("customer_id", "order_created_ts")).select(
        "order_id", "customer_id", "subscription_id", "order_created_ts"
    )


def prior_order_aggregate(*columns: Column | str) -> RunningAggregate:
    """Return a ``build_order_sequence`` aggregate giving the prior order's ``columns`` in a struct."""
    return running_max(F.struct(*ORDER_SORT_KEYS, *columns))


def build_order_sequence(
    orders: DataFrame,
    order_attributes: DataFrame | None = None,
    running_aggs: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Rank each customer's orders and add the prior order's id and timestamp.

    ``order_attributes`` must have at most one row per ``order_id``; its columns are joined in.
    ``running_aggs`` adds aggregates over the customer's earlier orders, computed in the same pass.
    """
    running_aggs = running_aggs or {}
    timeline = ChunkedTimeline.of(
        filter_dated_orders(orders), ["customer_id"], ORDER_SORT_KEYS
    )
    if order_attributes is not None:
        timeline = timeline.look_up(order_attributes, "order_id")
    all_aggs = {
        "earlier_orders": running_sum(F.lit(1)),
        "prior": prior_order_aggregate(),
        **running_aggs,
    }
    return timeline.scan(all_aggs).select(
        *timeline.rows.drop(CHUNK_COLUMN).columns,
        (F.coalesce("earlier_orders", F.lit(0)) + 1).cast("int").alias("order_rank"),
        F.col("prior.order_id").alias("prior_order_id"),
        F.col("prior.order_created_ts").alias("prior_order_created_ts"),
        *running_aggs,
    )
