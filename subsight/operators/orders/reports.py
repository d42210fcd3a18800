"""Monthly reports on customer transitions between products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import any_of
from subsight.operators.orders.products import PRODUCT_CLASSES
from subsight.operators.orders.rules import (
    BASKET_RULES,
    PURCHASE_MODES,
    PORTFOLIO_RULES,
    TransitionRule,
)


def basket_migration_matrix(basket_pairs: DataFrame) -> DataFrame:
    """Count repeat orders by month, prior product class mix and current product class mix."""
    prior_mix_window = Window.partitionBy("month", "prior_mix")
    return (
        basket_pairs.filter(F.col("prior_order_id").isNotNull())
        .groupBy(
            trunc_to_month("order_created_ts").alias("month"),
            _build_basket_label("prior").alias("prior_mix"),
            _build_basket_label("current").alias("current_mix"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn(
            "share", F.col("order_count") / F.sum("order_count").over(prior_mix_window)
        )
    )


def monthly_transition_rates(
    order_flags: DataFrame,
    orders: DataFrame,
    rules: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Compute the share of repeat orders flagged for each transition, by month and region."""
    customer_counts = (
        order_flags.filter(F.col("prior_order_id").isNotNull())
        .join(
            orders.select("order_id", F.col("unified_region").alias("region")),
            "order_id",
        )
        .groupBy(
            trunc_to_month("order_created_ts").alias("month"), "region", "customer_id"
        )
        .agg(
            F.count("*").alias("orders"),
            *[F.count_if(rule.flag).alias(rule.name) for rule in rules],
        )
    )
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("product_action"),
            F.sum("orders").alias("repeat_orders"),
            F.sum(rule.name).alias("flagged_orders"),
            F.count_if(F.col(rule.name) > 0).alias("flagged_customers"),
        )
        for rule in rules
    ]
    return (
        customer_counts.groupBy("month", "region")
        .agg(F.inline(F.array(*rule_structs)))
        .withColumn("rate", F.col("flagged_orders") / F.col("repeat_orders"))
    )


def cross_sell_definition_gap(
    order_flags: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compare the previous-order and portfolio cross-sell definitions, by month and rule."""
    rule_structs = []
    for rule in PORTFOLIO_RULES:
        order_flag = F.col(f"flags.{rule.flag}")
        portfolio_flag = F.col(f"portfolios.{rule.flag}")
        rule_structs.append(
            F.struct(
                F.lit(rule.name).alias("product_action"),
                F.count_if(order_flag & portfolio_flag).alias("in_both"),
                F.count_if(order_flag & ~portfolio_flag).alias("previous_order_only"),
                F.count_if(~order_flag & portfolio_flag).alias("portfolio_only"),
                F.count_if(~order_flag & ~portfolio_flag).alias("in_neither"),
            )
        )
    return (
        order_flags.alias("flags")
        .join(portfolios.alias("portfolios"), "order_id")
        .groupBy(trunc_to_month("flags.order_created_ts").alias("month"))
        .agg(F.inline(F.array(*rule_structs)))
    )


def _build_basket_label(prefix: str) -> Column:
    """Label a basket by its product classes, e.g. ``original+b``, ``none`` or ``no_basket``."""
    class_flags = {
        name: any_of(F.col(f"{prefix}_{name}_{m.name}") for m in PURCHASE_MODES)
        for name in PRODUCT_CLASSES
    }
    label = F.concat_ws(
        "+", *[F.when(is_present, name) for name, is_present in class_flags.items()]
    )
    has_any = any_of(class_flags.values())
    return F.when(has_any, label).when(~has_any, "none").otherwise("no_basket")
