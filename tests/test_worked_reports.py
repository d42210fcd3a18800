"""Test the reports on a synthetic dataset small enough to compute every expected value by hand."""

import pytest

from subsight.plans.catalog import discover_queries
from tests.helpers import values, write_shop

PRODUCTS = {
    "original": {"product_variant_id": 1, "is_a": True, "is_full_size_a": True},
    "flavor": {
        "product_variant_id": 2,
        "is_a": True,
        "is_full_size_a": True,
        "flavor": "Berry",
    },
    "b": {"product_variant_id": 3, "is_b": True, "is_full_size_b": True},
}

# Customer 1 switches from A to B and back. Customer 2 returns after 248 days and buys a flavor.
# Customer 3 also buys a flavor, with no edit. Order 7's business date falls in the next month.
ORDERS = [
    (1, 1, "2024-08-05", "2024-08-05", "NA", "original", ""),
    (2, 1, "2024-09-05", "2024-09-05", "NA", "b", "first_b"),
    (3, 1, "2024-09-25", "2024-09-25", "EU", "original", "winback"),
    (4, 2, "2024-01-06", "2024-01-06", "NA", "original", ""),
    (5, 2, "2024-09-10", "2024-09-10", "NA", "flavor", "winback"),
    (6, 3, "2024-08-20", "2024-08-20", "NA", "original", ""),
    (7, 3, "2024-09-30", "2024-10-01", "NA", "flavor", "winback first_b"),
]
EDITS = [
    (1, "3", "2024-09-02", 2),
    (1, "1", "2024-09-20", 3),
    (2, "2", "2024-09-08", 5),
]
TOUCHES = [
    (11, "2024-09-01", "Search", None),
    (11, "2024-09-05", "Direct", 2),
    (11, "2024-09-18", "Direct", None),
    (11, "2024-09-25", "Direct", 3),
    (12, "2024-09-26", "Direct", 99),
]
ORDER_PATHS = [
    (2, "first_b", "Search > Email", "2024-09-06"),
    (5, "winback", "Direct > Direct", "2024-10-20"),
]
OPEN_PATHS = [(11, "2024-09-12", "Email", "2024-09-12")]
# Customer 1 swaps plans in March. Customer 2 churns, reactivates, and has two concurrent
# subscriptions. Customer 3 starts and churns on the same day, in a late-arriving, duplicated record.
WINDOWS = [
    (10, 1, "2024-08-05", "2025-03-10", "2025-03-10"),
    (11, 1, "2025-03-10", None, "2025-03-10"),
    (20, 2, "2024-04-06", "2024-05-20", "2024-05-20"),
    (21, 2, "2024-09-10", "2024-11-15", "2024-11-15"),
    (22, 2, "2024-10-01", "2024-10-20", "2024-10-20"),
    (30, 3, "2025-04-08", "2025-04-07", "2025-06-20"),
    (30, 3, "2025-04-08", "2025-04-07", "2025-06-21"),
]


def make_records(columns, rows, **constants):
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    path_col = "unified_attribution_key_touchpoints"
    tables = {
        "shop_orders": make_records(
            "order_id customer_id order_created_ts order_created_date unified_region"
            " is_winback_order is_first_b_order",
            [
                (*order, "winback" in tags, "first_b" in tags)
                for *order, _, tags in ORDERS
            ],
            sales_channel="DTC",
        ),
        "order_lines": [
            {"order_id": order[0], "line_item_purchase_type": "Subscription"}
            | {"is_qualified_product": True, **PRODUCTS[order[5]]}
            for order in ORDERS
        ],
        "subscription_actions": make_records(
            "customer_id product_variant action_created_ts order_id_adjusted",
            EDITS,
            action="added",
            order_type="Sub",
            is_order_pending=False,
        ),
        "identity_map": [{"customer_id": 1, "person_id": 11}],
        "web_touches": make_records(
            "person_id event_occurred_ts attribution_source_sk order_id", TOUCHES
        ),
        "attribution_sources": make_records(
            "attribution_source_sk marketing_channel",
            [("Search", "Paid"), ("Direct", "Direct")],
        ),
        "order_paths": make_records(
            f"order_id mta_order_type {path_col} loaded_date", ORDER_PATHS
        ),
        "open_paths": make_records(
            f"person_id last_touch_date {path_col} loaded_date", OPEN_PATHS
        ),
        "status_history": make_records(
            "subscription_id customer_id start_date end_date loaded_date",
            WINDOWS,
            status="ACTIVE",
            region="NA",
        ),
    }
    write_shop(data_dir, tables)
    return lambda name: discover_queries()[name](spark, str(data_dir))


SEPTEMBER = "2024-09-01"
# Report name -> (filter condition, selected columns, expected rows).
WORKED_EXAMPLES = {
    "basket_migration_matrix": (
        "true",
        "month prior_mix current_mix order_count customer_count share",
        [
            (SEPTEMBER, "b", "original", 1, 1, 1),
            (SEPTEMBER, "original", "b", 1, 1, 1 / 3),
            (SEPTEMBER, "original", "flavor", 2, 2, 2 / 3),
        ],
    ),
    "monthly_transition_rates": (
        "flagged_orders > 0",
        "month region product_action repeat_orders flagged_orders flagged_customers rate",
        [
            (SEPTEMBER, "EU", "a_crossell_sub", 1, 1, 1, 1),
            (SEPTEMBER, "NA", "b_crossell_sub", 3, 1, 1, 1 / 3),
            (SEPTEMBER, "NA", "flavor_upsell_sub", 3, 2, 2, 2 / 3),
        ],
    ),
    "cross_sell_definition_gap": (
        "product_action LIKE '%sub' AND month = '2024-09-01'",
        "product_action in_both previous_order_only portfolio_only in_neither",
        [("a_crossell_sub", 0, 1, 0, 3), ("b_crossell_sub", 1, 0, 0, 3)],
    ),
    "first_family_orders": (
        "true",
        "customer_id family order_id order_rank days_since_first_order",
        [(1, "a", 1, 1, 0), (1, "b", 2, 2, 31), (2, "a", 4, 1, 0), (3, "a", 6, 1, 0)],
    ),
    "source_credit_by_action": (
        "true",
        "month product_action marketing_channel action_count pending_count share mean_age_hours",
        [
            (SEPTEMBER, "a_crossell_sub", "Direct", 1, 0, 1, 48),
            (SEPTEMBER, "b_crossell_sub", "Paid", 1, 0, 1, 24),
        ],
    ),
    "attribution_coverage_funnel": (
        "true",
        "order_id outcome",
        [
            (2, "attributed"),
            (3, "direct_or_unknown"),
            (5, "no_person"),
            (7, "no_action"),
        ],
    ),
    "portfolio_cross_sell_attribution": (
        "true",
        "order_id prior_order_id product_action action_ts person_id attribution_source_sk",
        [(2, 1, "b_crossell_sub", "2024-09-02", 11, "Search")],
    ),
    "person_regions": (
        "true",
        "person_id customer_id region",
        [(11, 1, "EU"), (11, 1, "NA"), (12, None, None)],
    ),
    "skipped_groups": (
        "true",
        "order_date region reason converted non_converted model_path_count",
        [
            ("2024-09-10", "NA", "no_model_paths", 1, 0, 0),
            ("2024-09-12", "EU", "no_conversions", 0, 1, 1),
            ("2024-09-12", "NA", "no_conversions", 0, 1, 1),
        ],
    ),
    "attribution_model_comparison": (
        "markov_conversions > 0",
        "mta_order_type unified_attribution_key markov_share last_touch_share markov_to_last_touch",
        [
            ("first_b", "Email", 0.5, 1, 0.5),
            ("first_b", "Search", 0.5, 0, None),
            ("winback", "Direct", 1, 1, 1),
        ],
    ),
    "monthly_order_counts": (
        "true",
        "month mta_order_type raw_orders",
        [(SEPTEMBER, "first_b", 2), (SEPTEMBER, "winback", 2)],
    ),
    "late_path_audit": (
        "true",
        "table_name month row_count missed_rows max_delay_days backfill_from backfill_to",
        [
            ("open_paths", SEPTEMBER, 1, 0, 0, None, None),
            ("order_paths", SEPTEMBER, 2, 1, 40, "2024-09-10", "2024-09-10"),
        ],
    ),
    "daily_subscription_flows": (
        "acquired + churned > 0 OR flow_date = '2025-06-30'",
        "flow_date acquired churned net_change active",
        [
            ("2024-04-06", 1, 0, 1, 1),
            ("2024-05-20", 0, 1, -1, 0),
            ("2024-08-05", 1, 0, 1, 1),
            ("2024-09-10", 1, 0, 1, 2),
            ("2024-10-01", 1, 0, 1, 3),
            ("2024-10-20", 0, 1, -1, 2),
            ("2024-11-15", 0, 1, -1, 1),
            ("2025-03-10", 1, 1, 0, 1),
            ("2025-06-30", 0, 0, 0, 1),
        ],
    ),
    "subscription_flow_changes": (
        "period_start IN ('2024-08-01', '2024-10-01', '2024-11-01', '2024-11-11')",
        "grain period_start acquired churned active acquired_change active_change_pct",
        [
            ("month", "2024-08-01", 1, 0, 1, 1, None),
            ("month", "2024-10-01", 1, 1, 2, 0, 0),
            ("month", "2024-11-01", 0, 1, 1, -1, -50),
            ("week", "2024-11-11", 0, 1, 1, 0, -50),
        ],
    ),
    "compare_grain_reports": (
        "gap != 0",
        "month measure subscription_value customer_value gap_pct",
        [
            ("2024-10-01", "acquired", 1, 0, None),
            ("2024-10-01", "churned", 1, 0, None),
            ("2025-03-01", "acquired", 1, 0, None),
            ("2025-03-01", "churned", 1, 0, None),
            ("2025-04-01", "acquired", 0, 1, -100),
            ("2025-04-01", "churned", 0, 1, -100),
        ],
    ),
    "restatement_drift": (
        "drift != 0 OR month >= '2025-06-01'",
        "month measure earlier_value later_value drift drift_pct",
        [
            ("2025-04-01", "churned", 0, 1, 1, None),
            ("2025-04-01", "new_subscribers", 0, 1, 1, None),
        ],
    ),
    "flicker_impact": (
        "churned > 0",
        "month opening new_subscribers clean_new churn_rate clean_churn_rate",
        [
            ("2024-05-01", 1, 0, 0, 1, 1),
            ("2024-11-01", 2, 0, 0, 0.5, 0.5),
            ("2025-04-01", 1, 1, 0, 1, 0),
        ],
    ),
    "island_anomalies": (
        "month >= '2024-09-01'",
        "month window_rows duplicate_rows inverted_rows island_count flicker_count flicker_share",
        [
            (SEPTEMBER, 1, 0, 0, 1, 0, 0),
            ("2024-10-01", 1, 0, 0, 0, 0, None),
            ("2025-03-01", 1, 0, 0, 0, 0, None),
            ("2025-04-01", 2, 1, 2, 1, 1, 1),
        ],
    ),
    "returning_vs_winback": (
        "true",
        "month in_both returning_only winback_only overlap",
        [(SEPTEMBER, 1, 0, 0, 1)],
    ),
    "starter_churn": (
        "true",
        "month island_kind started churned churn_rate",
        [
            ("2024-04-01", "new", 1, 0, 0),
            ("2024-08-01", "new", 1, 0, 0),
            (SEPTEMBER, "returning", 1, 0, 0),
            ("2025-04-01", "new", 1, 1, 1),
        ],
    ),
    "subscriber_year_over_year": (
        "month = '2025-05-01'",
        "measure value prior_year_value change change_pct",
        [
            ("active", 1, 0, 1, None),
            ("churned", 0, 1, -1, -100),
            ("new_subscribers", 0, 0, 0, None),
            ("opening", 1, 1, 0, 0),
            ("returning_subscribers", 0, 0, 0, None),
        ],
    ),
    "churn_after_transition": (
        "true",
        "product_action order_count customer_count churned_orders churn_rate churn_ratio",
        [
            ("a_crossell_sub", 1, 1, 0, 0, None),
            ("b_crossell_sub", 1, 1, 0, 0, None),
            ("flavor_upsell_sub", 1, 1, 1, 1, None),
        ],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_report_matches_hand_computed_values(report, name):
    condition, columns, expected = WORKED_EXAMPLES[name]
    actual = values(report(name).filter(condition), *columns.split())
    assert actual == [pytest.approx(row) for row in expected]
