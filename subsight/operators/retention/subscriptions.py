"""Reports that count subscriptions rather than customers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month, trunc_to_week
from subsight.functions.logic import is_true, percent, sum_columns
from subsight.operators.core.intervals import (
    cumulative_sum,
    fill_missing_periods,
    merge_intervals,
)
from subsight.operators.retention.islands import filter_active_windows

ACQUIRED = "acquired"
CHURNED = "churned"


def build_boundary_events(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each interval's start and non-null end into ``flow`` and ``flow_date`` rows."""
    return (
        intervals.withColumnsRenamed({"start_date": ACQUIRED, "end_date": CHURNED})
        .unpivot(list(keys), [ACQUIRED, CHURNED], "flow", "flow_date")
        .filter(F.col("flow_date").isNotNull())
    )


def build_subscription_events(history: DataFrame, as_of: date) -> DataFrame:
    """Build acquisition and churn events per subscription and region, up to ``as_of``."""
    keys = ("subscription_id", "region")
    windows = _filter_non_empty_windows(history, as_of).filter(
        F.col("region").isNotNull()
    )
    return build_boundary_events(merge_intervals(windows, keys), keys).filter(
        F.col("flow_date") <= as_of
    )


def daily_subscription_flows(history: DataFrame, as_of: date) -> DataFrame:
    """Count acquired, churned, net and active subscriptions by region and day, filling date gaps."""
    counts = (
        build_subscription_events(history, as_of)
        .groupBy("region", "flow_date")
        .agg(
            *[
                F.count_if(F.col("flow") == flow).alias(flow)
                for flow in (ACQUIRED, CHURNED)
            ]
        )
    )
    net_change = F.col(ACQUIRED) - F.col(CHURNED)
    return fill_missing_periods(
        counts, ["region"], "flow_date", "day", F.lit(as_of)
    ).select(
        "flow_date",
        "region",
        ACQUIRED,
        CHURNED,
        net_change.alias("net_change"),
        cumulative_sum(net_change, ["region"], "flow_date").alias("active"),
    )


def subscription_flow_changes(daily_flows: DataFrame) -> DataFrame:
    """Roll up daily flows by month and by week, and add period-over-period changes."""
    periods = F.create_map(
        F.lit("month"),
        trunc_to_month("flow_date"),
        F.lit("week"),
        trunc_to_week("flow_date"),
    )
    period_window = Window.partitionBy("grain", "region").orderBy("period_start")

    def lag_measure(measure: str) -> Column:
        return F.lag(measure).over(period_window)

    return (
        daily_flows.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "region")
        .agg(
            *sum_columns(ACQUIRED, CHURNED, "net_change"),
            F.max_by("active", "flow_date").alias("active"),
        )
        .withColumns(
            {
                f"{m}_change": F.col(m) - lag_measure(m)
                for m in (ACQUIRED, CHURNED, "active")
            }
        )
        .withColumn(
            "active_change_pct", percent(F.col("active_change"), lag_measure("active"))
        )
    )


def count_weekly_active_subscriptions(history: DataFrame, as_of: date) -> DataFrame:
    """Return exact counts of subscriptions and customers active on any day of each week, by region.

    Windows are expanded to week boundaries and merged per ID, so each ID contributes one +1 and one
    -1 event per merged interval instead of one row per week.
    """
    count_col_by_id_col = {
        "subscription_id": "active_subscriptions",
        "customer_id": "active_customers",
    }
    week_aligned_windows = (
        _filter_non_empty_windows(history, as_of)
        .withColumn("start_date", trunc_to_week("start_date"))
        .withColumn("end_date", trunc_to_week(F.date_add("end_date", 6)))
        .unpivot(
            ["region", "start_date", "end_date"],
            list(count_col_by_id_col),
            "kind",
            "holder",
        )
        .filter(F.col("holder").isNotNull())
    )
    intervals = merge_intervals(week_aligned_windows, ["holder", "kind", "region"])
    delta = F.when(F.col("flow") == ACQUIRED, 1).otherwise(-1)
    weekly_deltas = (
        build_boundary_events(intervals, ["kind", "region"])
        .groupBy("region", F.col("flow_date").alias("week_start"))
        .agg(
            *[
                F.sum(F.when(F.col("kind") == id_col, delta).otherwise(0)).alias(
                    count_col
                )
                for id_col, count_col in count_col_by_id_col.items()
            ]
        )
    )
    running_totals = [
        cumulative_sum(name, ["region"], "week_start").alias(name)
        for name in count_col_by_id_col.values()
    ]
    return (
        fill_missing_periods(
            weekly_deltas, ["region"], "week_start", "week", trunc_to_week(F.lit(as_of))
        )
        .select("week_start", "region", *running_totals)
        .filter(F.col("active_subscriptions") > 0)
    )


def _filter_non_empty_windows(history: DataFrame, as_of: date) -> DataFrame:
    """Return active subscription windows that cover at least one day up to ``as_of``."""
    is_empty = is_true(F.col("end_date") <= F.col("start_date"))
    return filter_active_windows(history, "subscription_id").filter(
        (F.col("start_date") <= as_of) & ~is_empty
    )
