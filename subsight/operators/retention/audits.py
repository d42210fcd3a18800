"""Audits of the subscriber reports and the underlying status history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.operators.core.intervals import fill_missing_periods
from subsight.operators.core.joins import null_safe_join
from subsight.operators.quality import compare_reports
from subsight.operators.retention.islands import (
    active_islands,
    filter_active_windows,
    is_zero_length_island,
    island_months,
    drop_zero_length_islands,
)
from subsight.operators.retention.metrics import (
    COUNT_COLUMNS,
    churn_rate,
    compute_subscriber_metrics,
)
from subsight.operators.retention.subscriptions import (
    ACQUIRED,
    CHURNED,
    build_boundary_events,
    build_subscription_events,
)

_MONTH_AND_REGION = ("month", "region")


def reconcile_stock_and_flow(
    metrics: DataFrame, as_of: date, group_columns: Sequence[str] = ("region",)
) -> DataFrame:
    """Check that each month opens at the prior month's active count and flows explain the change."""
    balances = metrics.select(
        *group_columns, "month", "opening", "net_change", "active"
    )
    previous_active = F.lag("active", 1, 0).over(
        Window.partitionBy(*group_columns).orderBy("month")
    )
    return (
        fill_missing_periods(
            balances, group_columns, "month", "month", trunc_to_month(F.lit(as_of))
        )
        .withColumn("previous_active", previous_active)
        .select(
            "month",
            *group_columns,
            "opening",
            "previous_active",
            "net_change",
            "active",
        )
        .withColumn("carry_gap", F.col("opening") - F.col("previous_active"))
        .withColumn(
            "flow_gap", F.col("active") - F.col("opening") - F.col("net_change")
        )
        .withColumn("is_balanced", (F.col("carry_gap") == 0) & (F.col("flow_gap") == 0))
    )


def flicker_impact(islands: DataFrame, as_of: date) -> DataFrame:
    """Compare monthly subscriber flows with and without zero-length (same-day) islands."""
    clean_aliases = {
        "new_subscribers": "clean_new",
        "returning_subscribers": "clean_returning",
        "churned": "clean_churned",
    }
    reported_metrics = compute_subscriber_metrics(island_months(islands, as_of))
    clean_metrics = compute_subscriber_metrics(
        island_months(drop_zero_length_islands(islands), as_of)
    )
    return (
        null_safe_join(
            reported_metrics.select(
                *_MONTH_AND_REGION, "opening", *clean_aliases, "churn_rate"
            ),
            clean_metrics.select(*_MONTH_AND_REGION, *clean_aliases).withColumnsRenamed(
                clean_aliases
            ),
            _MONTH_AND_REGION,
            "left",
        )
        .fillna(0, list(clean_aliases.values()))
        .withColumn("clean_churn_rate", churn_rate("clean_churned"))
    )


def island_anomalies(history: DataFrame, islands: DataFrame) -> DataFrame:
    """Report duplicate and inverted windows and the share of zero-length islands, by start month."""
    month = trunc_to_month("start_date").alias("month")
    distinct_window_count = F.count_distinct(
        F.struct("customer_id", "start_date", "end_date")
    )
    windows_by_month = filter_active_windows(history).groupBy(month)
    window_counts = windows_by_month.agg(
        F.count("*").alias("window_rows"),
        (F.count("*") - distinct_window_count).alias("duplicate_rows"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("inverted_rows"),
    )
    island_counts = islands.groupBy(month).agg(
        F.count("*").alias("island_count"),
        F.count_if(is_zero_length_island()).alias("flicker_count"),
    )
    return (
        window_counts.join(island_counts, "month", "left")
        .fillna(0)
        .withColumn("flicker_share", F.try_divide("flicker_count", "island_count"))
    )


def compare_grain_reports(flow_changes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare subscription-level and customer-level counts by month, region and measure."""
    subscription_counts = flow_changes.filter(
        F.col("grain") == "month"
    ).withColumnRenamed("period_start", "month")
    customer_counts = metrics.withColumn(
        ACQUIRED, F.col("new_subscribers") + F.col("returning_subscribers")
    )
    return compare_reports(
        subscription_counts,
        customer_counts,
        _MONTH_AND_REGION,
        [ACQUIRED, CHURNED, "active"],
    ).withColumnsRenamed({"value": "subscription_value", "baseline": "customer_value"})


def classify_subscription_events(
    history: DataFrame, islands: DataFrame, as_of: date
) -> DataFrame:
    """Classify subscription starts and ends by customer-level effect, and count them per month.

    The ``cause`` is ``customer_flow`` if the event coincides with the customer's acquisition or
    churn, ``swap`` if another of their subscriptions had the opposite event that day,
    ``concurrent`` if they had overlapping subscriptions, and ``no_customer`` if the subscription
    has no customer id.
    """
    subscription_owners = history.groupBy("subscription_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    join_keys = ("customer_id", "flow_date", "flow")
    customer_day_window = Window.partitionBy("customer_id", "flow_date")
    events = (
        build_subscription_events(history, as_of)
        .join(subscription_owners, "subscription_id")
        .groupBy(*join_keys, "region")
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "both_ways",
            F.min("flow").over(customer_day_window)
            != F.max("flow").over(customer_day_window),
        )
    )
    cause = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(F.col("island_number").isNotNull(), "customer_flow")
        .when(F.col("both_ways"), "swap")
        .otherwise("concurrent")
    )
    island_boundaries = build_boundary_events(islands, ["customer_id", "island_number"])
    return (
        events.join(island_boundaries, list(join_keys), "left")
        .groupBy(
            trunc_to_month("flow_date").alias("month"),
            "region",
            "flow",
            cause.alias("cause"),
        )
        .agg(F.sum("event_count").alias("event_count"))
    )


def restatement_drift(history: DataFrame, snapshot_date: date) -> DataFrame:
    """Measure how late-arriving rows changed the metrics of months closed as of ``snapshot_date``."""
    closed_through = snapshot_date.replace(day=1) - timedelta(days=1)

    def build_report(df: DataFrame) -> DataFrame:
        return compute_subscriber_metrics(
            island_months(active_islands(df), closed_through)
        )

    baseline = build_report(history.filter(F.col("loaded_date") <= snapshot_date))
    return compare_reports(
        build_report(history), baseline, _MONTH_AND_REGION, COUNT_COLUMNS
    ).select(
        *_MONTH_AND_REGION,
        "measure",
        F.col("baseline").alias("earlier_value"),
        F.col("value").alias("later_value"),
        F.col("gap").alias("drift"),
        F.col("gap_pct").alias("drift_pct"),
    )
