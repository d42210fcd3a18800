"""Subscriber churn after product transitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.logic import any_of, is_true
from subsight.operators.orders.rules import BASKET_RULES, TransitionRule

CHURN_HORIZON_DAYS = 90
# Label for repeat orders with no transition, the baseline that transitions are compared against.
NO_TRANSITION = "none"


def churn_after_transition(
    flags: DataFrame,
    islands: DataFrame,
    as_of: date,
    horizon_days: int = CHURN_HORIZON_DAYS,
    rules: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Compute, per transition, the share of orders whose island ended within ``horizon_days``.

    Includes only repeat orders placed during an island whose horizon has elapsed by ``as_of``.
    ``churn_ratio`` divides each rate by the rate for orders with no transition. Orders are
    pre-aggregated per customer and day, so the number of days bounds both sides of the join.
    """
    day = F.col("day")
    action = F.col("product_action")
    labels = [F.when(F.col(rule.flag), rule.name) for rule in rules]
    labels.append(F.when(~any_of(F.col(rule.flag) for rule in rules), NO_TRANSITION))
    daily_counts = (
        flags.filter(F.col("prior_order_id").isNotNull())
        .withColumn("day", F.to_date("order_created_ts"))
        .withColumn("product_action", F.explode(F.array(*labels)))
        .filter(action.isNotNull() & (day <= as_of - timedelta(days=horizon_days)))
        .groupBy("customer_id", day, action)
        .agg(F.count("*").alias("orders"))
    )
    has_churned = F.col("end_date") <= F.date_add(day, horizon_days)
    baseline_rate = F.max(F.when(action == NO_TRANSITION, F.col("churn_rate"))).over(
        Window.partitionBy()
    )
    return (
        daily_counts.join(islands, "customer_id")
        .filter((F.col("start_date") <= day) & ~is_true(F.col("end_date") <= day))
        .groupBy(action)
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(F.when(has_churned, F.col("orders")).otherwise(0)).alias(
                "churned_orders"
            ),
        )
        .withColumn("churn_rate", F.col("churned_orders") / F.col("order_count"))
        .withColumn("churn_ratio", F.try_divide("churn_rate", baseline_rate))
    )
