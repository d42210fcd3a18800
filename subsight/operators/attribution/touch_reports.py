"""Reports on last-touch attribution and the touch log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month, seconds_between
from subsight.functions.logic import all_not_null, any_of
from subsight.operators.attribution.identity import get_identity_links
from subsight.operators.attribution.last_touch import (
    attribute_orders,
    flag_marketing_touches,
    select_order_windows,
)
from subsight.operators.core.joins import null_safe_join
from subsight.operators.orders.rules import BASKET_RULES

# 2**14 registers per sketch: at most 16 KiB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def source_credit_by_action(
    credited_actions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute each marketing channel's share and mean touch age per month and action type."""
    month_action_window = Window.partitionBy("month", "product_action")
    return (
        credited_actions.join(sources, "attribution_source_sk", "left")
        .groupBy(
            trunc_to_month("action_ts").alias("month"),
            "product_action",
            "marketing_channel",
        )
        .agg(
            F.count("*").alias("action_count"),
            F.count_if("is_order_pending").alias("pending_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(_touch_age_seconds()).cast("double").alias("total_age"),
        )
        .withColumn(
            "share",
            F.col("action_count") / F.sum("action_count").over(month_action_window),
        )
        .withColumn("mean_age_hours", F.col("total_age") / F.col("action_count") / 3600)
        .drop("total_age")
    )


def approx_touch_age_quantiles(
    credited_actions: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of credited touch age per action type, within 0.01% rank error."""
    age_quantiles = F.percentile_approx(
        _touch_age_seconds().cast("bigint"), [p / 100 for p in percentiles], 10_000
    )
    return (
        credited_actions.groupBy("product_action")
        .agg(F.count("*").alias("action_count"), age_quantiles.alias("ages"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "ages")).alias(
                "percent", "age_seconds"
            ),
        )
        .select("product_action", "percent", "action_count", "age_seconds")
    )


def approx_source_reach(touches: DataFrame, sources: DataFrame) -> DataFrame:
    """Count touches and estimate distinct persons per channel and month (null month = all time).

    All-time estimates merge the monthly HLL sketches, so the touch log is read only once.
    """
    monthly_sketches = (
        touches.filter(all_not_null("person_id", "event_occurred_date"))
        .join(sources, "attribution_source_sk", "left")
        .groupBy(
            "marketing_channel", trunc_to_month("event_occurred_date").alias("month")
        )
        .agg(
            F.count("*").alias("touch_rows"),
            F.hll_sketch_agg("person_id", _HLL_LG_CONFIG_K).alias("persons"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("marketing_channel", "month")
        .agg(
            F.sum("touch_rows").alias("touch_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("approx_persons"),
        )
    )


def attribution_coverage_funnel(
    flags: DataFrame,
    transitions: DataFrame,
    identity: DataFrame,
    touches: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Label each flagged order as attributed to marketing, or with its funnel drop-off stage."""
    placed_orders = select_order_windows(transitions.filter(~F.col("is_order_pending")))
    credited_orders = attribute_orders(
        placed_orders, identity, flag_marketing_touches(touches, sources)
    )
    linked_customers = (
        get_identity_links(identity)
        .select("customer_id", F.lit(True).alias("linked"))
        .distinct()
    )
    edited_orders = placed_orders.select(
        "order_id", F.lit(True).alias("edited"), "max_action_timestamp"
    )
    funnel_orders = (
        flags.filter(any_of(F.col(rule.flag) for rule in BASKET_RULES))
        .join(edited_orders, "order_id", "left")
        .join(credited_orders.select("order_id", "is_marketing"), "order_id", "left")
    )
    outcome = (
        F.when(F.isnull("edited"), "no_action")
        .when(F.isnull("max_action_timestamp"), "no_action_time")
        .when(F.isnull("linked"), "no_person")
        .when(F.isnull("is_marketing"), "no_touch")
        .when(~F.col("is_marketing"), "direct_or_unknown")
        .otherwise("attributed")
    )
    return null_safe_join(
        funnel_orders, linked_customers, ["customer_id"], "left"
    ).select("order_id", "customer_id", "order_created_ts", outcome.alias("outcome"))


def _touch_age_seconds() -> Column:
    return seconds_between(F.col("event_occurred_ts"), F.col("action_ts"))
