"""Queries for subscriber acquisition, reactivation, churn and retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subsight.jobs.retention_marts import rebuild_island_months, rebuild_islands
from subsight.jobs.transition_marts import ClassifiedShop
from subsight.operators.retention import (
    audits,
    cohorts,
    engagement,
    islands,
    metrics,
    outcomes,
    subscriptions,
)
from subsight.plans.defaults import (
    PREVIOUS_EXTRACT_DATE,
    REPORT_DATE,
    resolve_output_location,
)
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table

# Default grouping columns for reports. ``by`` can also be empty or include "tenure_band".
_BY_REGION = ("region",)


def active_islands(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the table of islands: each customer's continuous periods of active subscription."""
    return rebuild_islands(
        Shop.from_folder(spark, data_dir), resolve_output_location(spark, output)
    )


def island_months(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    validated_from: date = islands.VALIDATED_FROM,
) -> DataFrame:
    """Rebuild the islands and their monthly table, with flow flags and tenure bands."""
    shop = Shop.from_folder(spark, data_dir)
    return rebuild_island_months(
        shop, resolve_output_location(spark, output), as_of, validated_from
    )


def subscriber_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = _BY_REGION,
) -> DataFrame:
    """Rebuild both island tables, and report stock, flows and churn by month and slice."""
    island_months_df = island_months(spark, data_dir, output=output, as_of=as_of)
    return metrics.compute_subscriber_metrics(island_months_df, by)


def tenure_band_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = _BY_REGION,
) -> DataFrame:
    """Compute monthly churn by slice and tenure band."""
    return metrics.tenure_band_churn(
        _build_island_months(_load_status_history(spark, data_dir), as_of), by
    )


def starter_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = _BY_REGION,
) -> DataFrame:
    """Count new and returning subscribers who churn in the month they started."""
    return metrics.starter_churn(
        _build_island_months(_load_status_history(spark, data_dir), as_of), by
    )


def subscriber_year_over_year(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = _BY_REGION,
) -> DataFrame:
    """Compare monthly subscriber stock and flows year over year."""
    return metrics.compare_year_over_year(
        _compute_metrics(_load_status_history(spark, data_dir), as_of, by), as_of, by
    )


def subscriber_period_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = _BY_REGION,
) -> DataFrame:
    """Roll up subscriber metrics by quarter, by year and for all time."""
    return metrics.roll_up_periods(
        _compute_metrics(_load_status_history(spark, data_dir), as_of, by), as_of, by
    )


def subscriber_metrics_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    grains: Sequence[str] = metrics.GRAINS,
    slices: Sequence[str] = tuple(metrics.SLICES),
) -> DataFrame:
    """Rebuild the table of subscriber stock, flows and churn at every time grain and slice."""
    cube = metrics.build_metrics_cube(
        _build_island_months(_load_status_history(spark, data_dir), as_of),
        as_of,
        grains,
        slices,
    )
    return rebuild_table(
        cube, f"{resolve_output_location(spark, output)}/subscriber_metrics_cube"
    )


def churn_after_transition(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    horizon_days: int = outcomes.CHURN_HORIZON_DAYS,
) -> DataFrame:
    """Compare churn after repeat orders with and without a product transition."""
    shop = Shop.from_folder(spark, data_dir)
    flags_df = ClassifiedShop(shop).flags()
    islands_df = islands.active_islands(shop["status_history"])
    return outcomes.churn_after_transition(flags_df, islands_df, as_of, horizon_days)


def subscriber_cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count each monthly acquisition cohort's active subscribers at every later month end."""
    return cohorts.compute_cohort_retention(
        islands.active_islands(_load_status_history(spark, data_dir)), as_of
    )


def subscriber_survival(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute survival curves for new and returning subscribers, censoring those still active."""
    return cohorts.compute_survival_curves(
        islands.active_islands(_load_status_history(spark, data_dir)), as_of
    )


def engagement_periods(
    spark: SparkSession, data_dir: str, *, gap_days: int = engagement.WINBACK_GAP_DAYS
) -> DataFrame:
    """Split each customer's order history into engagement periods at every winback order."""
    shop = Shop.from_folder(spark, data_dir)
    return engagement.build_engagement_periods(
        shop["shop_orders"], shop["order_lines"], gap_days
    )


def winback_orders(
    spark: SparkSession, data_dir: str, *, gap_days: int = engagement.WINBACK_GAP_DAYS
) -> DataFrame:
    """Return orders that follow a long inactivity gap, regardless of the upstream campaign tag."""
    shop = Shop.from_folder(spark, data_dir)
    return engagement.winback_orders(shop["shop_orders"], shop["order_lines"], gap_days)


def returning_vs_winback(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure the monthly overlap of returning subscribers and customers with winback orders."""
    islands_df = islands.active_islands(_load_status_history(spark, data_dir))
    return engagement.returning_vs_winback(
        islands_df, engagement_periods(spark, data_dir), as_of
    )


def daily_subscription_flows(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count acquired, churned, net and active subscriptions per day and region."""
    return subscriptions.daily_subscription_flows(
        _load_status_history(spark, data_dir), as_of
    )


def subscription_flow_changes(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute month-over-month and week-over-week changes from the daily subscription flows."""
    daily_flows = daily_subscription_flows(spark, data_dir, as_of=as_of)
    return subscriptions.subscription_flow_changes(daily_flows)


def weekly_active_subscriptions(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count subscriptions and customers that were active on any day of each week."""
    return subscriptions.count_weekly_active_subscriptions(
        _load_status_history(spark, data_dir), as_of
    )


def flicker_impact(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure how excluding same-day islands would change the monthly flows and churn rate."""
    return audits.flicker_impact(
        islands.active_islands(_load_status_history(spark, data_dir)), as_of
    )


def stock_flow_check(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check that each month opens with the prior month's active count and its flows reconcile."""
    return audits.reconcile_stock_and_flow(
        _compute_metrics(_load_status_history(spark, data_dir), as_of), as_of
    )


def compare_grain_reports(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare subscription-grain and customer-grain counts per month and region."""
    history = _load_status_history(spark, data_dir)
    daily_flows = subscriptions.daily_subscription_flows(history, as_of)
    flow_changes = subscriptions.subscription_flow_changes(daily_flows)
    return audits.compare_grain_reports(flow_changes, _compute_metrics(history, as_of))


def grain_gap_causes(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify subscription starts and ends as true flows, plan swaps or second subscriptions."""
    history = _load_status_history(spark, data_dir)
    return audits.classify_subscription_events(
        history, islands.active_islands(history), as_of
    )


def restatement_drift(
    spark: SparkSession, data_dir: str, *, earlier_pull: date = PREVIOUS_EXTRACT_DATE
) -> DataFrame:
    """Measure how closed months of the subscriber report have changed since an earlier extract."""
    return audits.restatement_drift(_load_status_history(spark, data_dir), earlier_pull)


def island_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and inverted status windows and same-day islands per month."""
    history = _load_status_history(spark, data_dir)
    return audits.island_anomalies(history, islands.active_islands(history))


def _load_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop.from_folder(spark, data_dir)["status_history"]


def _build_island_months(history: DataFrame, as_of: date) -> DataFrame:
    return islands.island_months(islands.active_islands(history), as_of)


def _compute_metrics(
    history: DataFrame, as_of: date, by: Sequence[str] = _BY_REGION
) -> DataFrame:
    return metrics.compute_subscriber_metrics(_build_island_months(history, as_of), by)
