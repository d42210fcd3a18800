"""Customer engagement and winbacks, derived from orders rather than subscription status."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.operators.orders.sequence import ORDER_SORT_KEYS, filter_dated_orders

# Minimum days since the previous qualified order for an order to count as a winback.
WINBACK_GAP_DAYS = 180


def filter_qualified_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep dated orders that have at least one qualified (core) product line."""
    qualified_order_ids = (
        lines.filter("is_qualified_product").select("order_id").distinct()
    )
    return filter_dated_orders(orders).join(qualified_order_ids, "order_id")


def winback_orders(
    orders: DataFrame, lines: DataFrame, gap_days: int = WINBACK_GAP_DAYS
) -> DataFrame:
    """Return orders placed at least ``gap_days`` after the customer's previous qualified order."""
    return (
        build_engagement_periods(orders, lines, gap_days)
        .filter("is_winback")
        .select(
            F.col("first_order_id").alias("order_id"),
            "customer_id",
            F.col("start_date").alias("order_date"),
            "gap_days",
        )
    )


def build_engagement_periods(
    orders: DataFrame, lines: DataFrame, gap_days: int = WINBACK_GAP_DAYS
) -> DataFrame:
    """Sessionize each customer's qualified orders, starting a new period at each winback order.

    Orders are first aggregated to one row per customer and day to bound the window partition size.
    """
    daily_orders = (
        filter_qualified_orders(orders, lines)
        .groupBy("customer_id", F.to_date("order_created_ts").alias("day"))
        .agg(
            F.min_by("order_id", F.struct(*ORDER_SORT_KEYS)).alias("first_order_id"),
            F.count("*").alias("order_count"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    running_winback_count = F.count_if(F.col("gap_days") >= gap_days).over(
        customer_window
    )
    return (
        daily_orders.withColumn(
            "gap_days", F.datediff("day", F.lag("day").over(customer_window))
        )
        .withColumn("period_number", (running_winback_count + 1).cast("int"))
        .groupBy("customer_id", "period_number")
        .agg(
            F.min_by("first_order_id", "day").alias("first_order_id"),
            F.min("day").alias("start_date"),
            F.max("day").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
            F.min_by("gap_days", "day").alias("gap_days"),
        )
        .withColumn("is_winback", F.col("period_number") > 1)
    )


def returning_vs_winback(
    islands: DataFrame, periods: DataFrame, as_of: date
) -> DataFrame:
    """Count customers per month who reactivated a subscription, placed a winback order, or both."""
    reactivations = islands.filter(F.col("island_number") > 1).select(
        "customer_id", "start_date", F.lit(False).alias("is_winback")
    )
    winbacks = periods.filter("is_winback").select(*reactivations.columns)
    is_returning = F.col("returned")
    is_winback = F.col("won_back")
    return (
        reactivations.unionByName(winbacks)
        .groupBy("customer_id", trunc_to_month("start_date").alias("month"))
        .agg(
            F.bool_or(~F.col("is_winback")).alias("returned"),
            F.bool_or("is_winback").alias("won_back"),
        )
        .filter(F.col("month") <= as_of)
        .groupBy("month")
        .agg(
            F.count_if(is_returning & is_winback).alias("in_both"),
            F.count_if(~is_winback).alias("returning_only"),
            F.count_if(~is_returning).alias("winback_only"),
            (F.count_if(is_returning & is_winback) / F.count("*")).alias("overlap"),
        )
    )
