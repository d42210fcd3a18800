"""Hand-computed upsell, downgrade and cross-sell test cases, under default and strict rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subsight.operators.orders import flags, portfolio, products, transitions
from subsight.operators.orders.rules import BASKET_RULES, build_rules_per_mode
from tests.helpers import table, values

VARIANTS = {
    "original": {"product_variant_id": 1, "is_a": True, "is_full_size_a": True},
    "flavor": {
        "product_variant_id": 2,
        "is_a": True,
        "is_full_size_a": True,
        "flavor": "Berry",
    },
    "b": {"product_variant_id": 3, "is_b": True, "is_full_size_b": True},
    "sample": {"product_variant_id": 4, "is_qualified_product": False},
}
PURCHASE_TYPES = {"sub": "Subscription", "otp": "OTP", "gift": "Free Gift"}
PENDING_ORDER_ID = 99


class Customer:
    """One customer's orders, with IDs from 1. Each is a date followed by "<product> <mode>" lines."""

    def __init__(self, spark, *orders):
        self.spark = spark
        self.orders = table(
            spark,
            "shop_orders",
            [
                {
                    "order_id": order_id,
                    "customer_id": 7,
                    "order_created_ts": f"2024-{day}",
                }
                for order_id, (day, *_) in enumerate(orders, 1)
            ],
        )
        # Order 0 is not this customer's; it ensures every product appears in the product lookup.
        lines_by_order = [
            [f"{product} otp" for product in VARIANTS],
            *[lines for _, *lines in orders],
        ]
        self.lines = table(
            spark,
            "order_lines",
            [
                {
                    "order_id": order_id,
                    "line_item_purchase_type": PURCHASE_TYPES[line.split()[1]],
                    "is_qualified_product": True,
                    **VARIANTS[line.split()[0]],
                }
                for order_id, lines in enumerate(lines_by_order)
                for line in lines
            ],
        )
        self.baskets = products.build_order_baskets(
            self.lines, products.product_classes(self.lines)
        )

    def flags(self, since=date(2024, 1, 1), **options):
        return flags.order_flags(self.orders, self.baskets, since, **options)

    def transitions(self, *edits, strict=False):
        actions_df = table(self.spark, "subscription_actions", edits)
        tagged_df = products.tag_actions(
            actions_df, products.product_classes(self.lines)
        )
        if not strict:
            return transitions.order_transitions(self.flags(), tagged_df)
        priors_df = transitions.get_priors_from_orders(self.orders, self.baskets)
        return transitions.build_order_transitions_strict(
            self.flags(), tagged_df, priors_df
        )

    def cross_sells(self, *edits, strict=False):
        actions_df = table(self.spark, "subscription_actions", edits)
        families_df = products.product_families(self.lines)
        tagged_df = products.tag_actions(
            actions_df, families_df, products.PRODUCT_FAMILIES
        )
        portfolios_df = portfolio.customer_portfolios(self.orders, self.lines)
        return portfolio.portfolio_cross_sell(portfolios_df, tagged_df, strict)


def make_edit(day, action, product, order_id, mode="Sub", after=None):
    return {
        "customer_id": 7,
        "product_variant": str(VARIANTS[product]["product_variant_id"]),
        "action": action,
        "order_type": mode,
        "action_created_ts": day and f"2024-{day}",
        "order_id_adjusted": order_id,
        "is_order_pending": order_id == PENDING_ORDER_ID,
        "prior_order_id": after,
    }


def test_flags_each_order_against_prior_order(spark):
    history = [
        (["original sub"], set()),
        (["original sub", "flavor sub"], {"flavor_upsell_sub"}),
        (["flavor sub"], set()),
        (["original sub", "b sub"], {"flavor_downgrade_sub", "b_crossell_sub"}),
        (["b sub"], set()),
        (["flavor sub"], {"a_crossell_sub"}),
        (["b otp"], set()),
        (["sample otp"], set()),
        (["original otp"], set()),
    ]
    customer = Customer(
        spark, *[(f"01-0{n}", *lines) for n, (lines, _) in enumerate(history, 1)]
    )
    rows = customer.flags().orderBy("order_id").collect()
    actual_flags = [
        {rule.name for rule in BASKET_RULES if row[rule.flag]} for row in rows
    ]
    assert actual_flags == [expected_flags for _, expected_flags in history]
    assert rows[7].current_b_otp is None and rows[8].prior_b_otp is None


def test_order_before_cutoff_is_used_as_prior_order(spark):
    customer = Customer(spark, ("07-31", "original sub"), ("08-01", "flavor sub"))
    flagged_df = customer.flags(since=date(2024, 8, 1))
    assert values(flagged_df, "order_id", "prior_order_id", "is_flavor_upsell_sub") == [
        (2, 1, True)
    ]


def test_supports_custom_rules(spark):
    customer = Customer(spark, ("01-01", "b otp"), ("02-01", "flavor otp"))
    flagged_df = customer.flags(
        moves=build_rules_per_mode("b_to_flavor", ["flavor"], ["b"])
    )
    assert values(flagged_df, "order_id", "is_b_to_flavor_otp") == [
        (1, False),
        (2, True),
    ]


class TestDecisionTimes:
    @pytest.fixture
    def upsold(self, spark):
        return Customer(spark, ("02-10", "original sub"), ("03-10", "flavor sub"))

    @pytest.mark.parametrize(
        ("strict", "day"), [(False, "2024-03-05"), (True, "2024-03-03")]
    )
    def test_unrelated_edit_sets_transition_timestamp_unless_strict(
        self, upsold, strict, day
    ):
        edits = make_edit("03-03", "added", "flavor", 2), make_edit(
            "03-05", "removed", "b", 2
        )
        assert values(
            upsold.transitions(*edits, strict=strict), "flavor_upsell_sub_ts"
        ) == [(day,)]

    def test_null_edit_timestamp_falls_back_to_order_timestamp(self, upsold):
        edits = make_edit("03-03", "added", "flavor", 2), make_edit(
            None, "added", "flavor", 2
        )
        assert values(upsold.transitions(*edits), "max_action_timestamp") == [
            ("2024-03-10",)
        ]

    def test_excludes_flagged_order_without_edits(self, upsold):
        assert upsold.transitions().isEmpty()

    def test_unpivot_fills_null_transition_timestamp_from_order(self, upsold):
        transitions_df = upsold.transitions(
            make_edit("03-03", "added", "flavor", 2, mode="OTP")
        )
        assert values(
            transitions_df, "unique_action_ts_count", "max_action_timestamp"
        ) == [(0, None)]
        unpivoted_df = transitions.unpivot_transitions(transitions_df)
        assert values(unpivoted_df, "product_action", "action_ts") == [
            ("flavor_upsell_sub", "2024-03-10")
        ]

    @pytest.mark.parametrize(
        ("strict", "wanted"),
        [(False, (None, False, None)), (True, (2, True, "2024-04-02"))],
    )
    def test_prior_order_without_successor_matches_only_if_strict(
        self, upsold, strict, wanted
    ):
        transitions_df = upsold.transitions(
            make_edit("04-02", "added", "b", PENDING_ORDER_ID, after=2), strict=strict
        )
        assert values(
            transitions_df, "prior_order_id", "is_b_crossell_sub", "b_crossell_sub_ts"
        ) == [wanted]


class TestPortfolio:
    @pytest.fixture
    def cross_sold(self, spark):
        return Customer(spark, ("01-01", "original otp"), ("02-01", "b sub"))

    @pytest.fixture
    def holds_only_a(self, spark):
        return Customer(spark, ("01-01", "original otp"), ("02-01", "flavor sub"))

    def test_matching_edit_sets_cross_sell_timestamp(self, cross_sold):
        cross_sells_df = cross_sold.cross_sells(make_edit("01-10", "added", "b", 2))
        assert values(cross_sells_df, "b_crossell_sub_ts") == [("2024-01-10",)]

    @pytest.mark.parametrize(
        ("strict", "day"), [(False, "2024-02-01"), (True, "2024-01-10")]
    )
    def test_unrelated_edit_forces_order_timestamp_unless_strict(
        self, cross_sold, strict, day
    ):
        edits = make_edit("01-10", "added", "b", 2), make_edit(
            "01-12", "removed", "original", 2
        )
        cross_sells_df = cross_sold.cross_sells(*edits, strict=strict)
        assert values(cross_sells_df, "b_crossell_sub_ts") == [(day,)]

    def test_variant_also_used_as_free_gift_counts_as_unrelated_edit(self, spark):
        customer = Customer(
            spark, ("01-01", "original otp", "b gift"), ("02-01", "b sub")
        )
        cross_sells_df = customer.cross_sells(make_edit("01-10", "added", "b", 2))
        assert values(cross_sells_df, "b_crossell_sub_ts") == [("2024-02-01",)]

    def test_excludes_edits_at_exact_order_timestamps(self, cross_sold):
        edits = make_edit("01-01", "added", "b", 2), make_edit("02-01", "added", "b", 2)
        assert cross_sold.cross_sells(*edits).isEmpty()

    def test_pending_b_uses_first_edit_for_otp_and_last_for_subscription(
        self, holds_only_a
    ):
        edits = [
            make_edit(day, "added", "b", PENDING_ORDER_ID, mode)
            for day in ("03-01", "03-04")
            for mode in ("OTP", "Sub")
        ]
        cross_sells_df = holds_only_a.cross_sells(*edits)
        actual = values(
            cross_sells_df,
            "b_crossell_otp_ts",
            "b_crossell_sub_ts",
            "unique_action_ts_count",
        )
        assert actual == [("2024-03-01", "2024-03-04", 2)]

    @pytest.mark.parametrize(
        ("strict", "priors"), [(False, [(2,)]), (True, [(1,), (2,)])]
    )
    def test_retains_superseded_pending_edits_only_if_strict(
        self, holds_only_a, strict, priors
    ):
        edits = make_edit("01-15", "added", "b", PENDING_ORDER_ID), make_edit(
            "02-15", "added", "b", PENDING_ORDER_ID
        )
        cross_sells_df = holds_only_a.cross_sells(*edits, strict=strict)
        assert (
            values(cross_sells_df.filter(F.col("is_b_crossell_sub")), "prior_order_id")
            == priors
        )
