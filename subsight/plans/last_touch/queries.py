"""Queries that attribute product decisions to a single marketing touch."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from subsight.functions.paths import DIRECT
from subsight.jobs.transition_marts import TransitionMarts, summarize_marts
from subsight.operators.attribution import identity, last_touch, touch_reports, windows
from subsight.plans.defaults import open_marts, resolve_output_location
from subsight.sources.shop import Shop


def last_non_direct_by_order(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    direct_label: str = DIRECT
) -> DataFrame:
    """Rebuild the table that attributes each order to its last known non-Direct touch."""
    marts = open_marts(spark, data_dir, output, direct=direct_label)
    return marts.table("last_non_direct_by_order")


def last_non_direct_by_action(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    direct_label: str = DIRECT
) -> DataFrame:
    """Rebuild the table that attributes each transition to the touch before its decision time."""
    marts = open_marts(spark, data_dir, output, direct=direct_label)
    return marts.table("last_non_direct_by_action")


def transition_marts_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Rebuild the flag, transition and last-touch tables, then read back and summarize each.

    Runs in two phases, as when the touch log arrives later than the orders. The first stops after
    the transitions; the second skips the completed tables and builds the remaining two.
    """
    shop = Shop.from_folder(spark, data_dir)
    output = resolve_output_location(spark, output)
    run_id = run_id or uuid4().hex
    TransitionMarts(shop, output, run_id=run_id).rebuild(through="order_transitions")
    return summarize_marts(TransitionMarts(shop, output, run_id=run_id).rebuild())


def dedupe_daily_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate touches before each order's decision, keeping the latest per source and day."""
    marts = open_marts(spark, data_dir)
    return windows.dedupe_daily_touches(
        marts.table("order_transitions"),
        marts.shop["identity_map"],
        marts.shop["web_touches"],
    )


def last_touch_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its last touch, including Direct and unknown sources."""
    marts = open_marts(spark, data_dir)
    return last_touch.last_touch_any_source(
        marts.table("order_transitions"),
        marts.shop["identity_map"],
        marts.shop["web_touches"],
    )


def last_non_direct_with_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 30,
    direct_label: str = DIRECT
) -> DataFrame:
    """Compare each transition's attribution with and without a lookback window."""
    inputs = open_marts(spark, data_dir).action_credit_inputs()
    lookback = timedelta(days=lookback_days)
    return last_touch.last_non_direct_with_lookback(*inputs, lookback, direct_label)


def source_credit_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly channel credit and touch age for each transition type."""
    inputs = open_marts(spark, data_dir).action_credit_inputs()
    attributed_actions = last_touch.last_non_direct_by_action(*inputs)
    return touch_reports.source_credit_by_action(attributed_actions, inputs.sources)


def approx_touch_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from attributed touch to decision, to tune the lookback."""
    inputs = open_marts(spark, data_dir).action_credit_inputs()
    return touch_reports.approx_touch_age_quantiles(
        last_touch.last_non_direct_by_action(*inputs)
    )


def attribution_coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each flagged order matched a marketing source, or where it dropped out."""
    marts = open_marts(spark, data_dir)
    inputs = marts.order_credit_inputs()
    return touch_reports.attribution_coverage_funnel(
        marts.table("order_flags"), *inputs
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers who share web person IDs, where one touch can be credited many times."""
    return identity.identity_clusters(Shop.from_folder(spark, data_dir)["identity_map"])


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct persons each channel reached, per month and overall."""
    shop = Shop.from_folder(spark, data_dir)
    return touch_reports.approx_source_reach(
        shop["web_touches"], shop["attribution_sources"]
    )
