"""Test the retention reports against hand-computed results for a small subscriber history."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subsight.operators.retention import (
    audits,
    cohorts,
    engagement,
    metrics,
    subscriptions,
)
from subsight.operators.retention.islands import active_islands, island_months
from tests.helpers import table, values

AS_OF = date(2024, 4, 30)
# Columns: customer_id, subscription_id, status, start_date, end_date.
WINDOWS = [
    (1, 10, "ACTIVE", "2024-01-10", "2024-02-15"),
    (1, 10, "ACTIVE", "2024-01-10", "2024-02-15"),
    (1, 11, "ACTIVE", "2024-01-20", "2024-01-25"),
    (1, 12, "ACTIVE", "2024-02-15", "2024-03-01"),
    (1, 12, "ACTIVE", "2024-04-05", None),
    (2, 20, "ACTIVE", "2024-02-01", "2024-01-20"),
    (2, 20, "PAUSED", "2024-02-10", "2024-03-10"),
    (3, 30, "ACTIVE", "2023-12-02", None),
    (3, 30, "ACTIVE", "2024-02-05", "2024-02-09"),
]


@pytest.fixture
def history(spark):
    columns = ("customer_id", "subscription_id", "status", "start_date", "end_date")
    rows = [dict(zip(columns, window, strict=True), region="NA") for window in WINDOWS]
    return table(spark, "status_history", rows)


@pytest.fixture
def months(history):
    return island_months(
        active_islands(history), AS_OF, validated_from=date(2024, 3, 1)
    )


def test_adjacent_windows_merge_and_inverted_window_has_zero_length(history):
    assert values(active_islands(history).drop("region")) == [
        (1, 1, "2024-01-10", "2024-03-01"),
        (1, 2, "2024-04-05", None),
        (2, 1, "2024-02-01", "2024-02-01"),
        (3, 1, "2023-12-02", None),
    ]


def test_monthly_stock_and_flows(months):
    assert values(metrics.compute_subscriber_metrics(months, by=())) == [
        ("2023-12-01", 0, 1, 0, 0, 1, 1, None, False),
        ("2024-01-01", 1, 1, 0, 0, 1, 2, 0, False),
        ("2024-02-01", 2, 1, 0, 1, 0, 2, 0.5, False),
        ("2024-03-01", 2, 0, 0, 1, -1, 1, 0.5, True),
        ("2024-04-01", 1, 0, 1, 0, 1, 2, 0, True),
    ]


def test_tenure_band_bounds_are_inclusive(months):
    tenures = values(months.filter("customer_id = 3"), "tenure_band", "tenure_days")
    assert tenures == [(0, None), (1, 30), (2, 61), (2, 90), (2, 121)]


def test_quarter_uses_opening_and_closing_counts_so_churn_rate_can_exceed_one(months):
    rollup_df = metrics.roll_up_periods(
        metrics.compute_subscriber_metrics(months), AS_OF
    )
    first_quarter_df = rollup_df.filter(
        "grain = 'quarter' and period_start = '2024-01-01'"
    )
    assert values(first_quarter_df, "opening", "churned", "active", "churn_rate") == [
        (1, 2, 1, 2.0)
    ]


def test_reconciliation_detects_missing_month(months):
    report_df = metrics.compute_subscriber_metrics(months).filter(
        F.col("month") != date(2024, 2, 1)
    )
    unbalanced_df = audits.reconcile_stock_and_flow(report_df, AS_OF).filter(
        ~F.col("is_balanced")
    )
    assert values(unbalanced_df, "month", "carry_gap") == [
        ("2024-02-01", -2),
        ("2024-03-01", 2),
    ]


def test_reactivated_customers_count_as_active_but_not_as_never_churned(history):
    retention_df = cohorts.compute_cohort_retention(active_islands(history), AS_OF)
    january_cohort_df = retention_df.filter("cohort_month = '2024-01-01'")
    assert values(
        january_cohort_df, "months_since", "active_customers", "never_churned"
    ) == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, 0),
    ]


def test_survival_curve_counts_open_islands_as_at_risk(history):
    curve_df = cohorts.compute_survival_curves(active_islands(history), AS_OF).filter(
        "island_kind = 'new'"
    )
    assert values(curve_df, "duration_days", "at_risk", "censored", "survival") == [
        (0, 3, 0, pytest.approx(2 / 3)),
        (51, 2, 0, pytest.approx(1 / 3)),
        (150, 1, 1, pytest.approx(1 / 3)),
    ]


def test_classifies_subscription_events_by_customer_impact(history):
    causes_df = audits.classify_subscription_events(
        history, active_islands(history), AS_OF
    )
    assert values(
        causes_df.groupBy("cause").agg(F.sum("event_count").alias("events"))
    ) == [
        ("concurrent", 2),
        ("customer_flow", 4),
        ("swap", 2),
    ]


def test_customer_with_two_subscriptions_counts_once_per_week(history):
    weekly_df = subscriptions.count_weekly_active_subscriptions(history, AS_OF)
    assert values(weekly_df.filter("week_start = '2024-02-12'")) == [
        ("2024-02-12", "NA", 3, 2)
    ]


def test_winback_requires_180_calendar_days_since_last_qualified_order(spark):
    timestamps = [
        "2023-01-01 23:00",
        "2023-06-29 23:30",
        "2023-09-01 00:00",
        "2023-12-26 00:10",
    ]
    orders = [
        {"order_id": n, "customer_id": 1, "order_created_ts": ts}
        for n, ts in enumerate(timestamps)
    ]
    lines = [{"order_id": n, "is_qualified_product": n != 2} for n in range(4)]
    winbacks_df = engagement.winback_orders(
        table(spark, "shop_orders", orders), table(spark, "order_lines", lines)
    )
    assert values(winbacks_df, "order_id", "gap_days") == [(3, 180)]
