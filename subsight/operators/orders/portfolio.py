"""Detect cross-sells against a customer's full purchase history, across both purchase modes.

``tagged_edits`` always refers to subscription edits tagged by product family. ``strict=True``
enables the stricter rules documented on each function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import all_not_null, any_of, is_true
from subsight.operators.core.joins import null_safe_join, spread_join
from subsight.operators.core.scan import asof_join, running_max, running_min
from subsight.operators.orders.products import PRODUCT_FAMILIES, flag_order_families
from subsight.operators.orders.rules import ADDED, PURCHASE_MODES, PORTFOLIO_RULES
from subsight.operators.orders.sequence import (
    ORDER_AND_PRIOR_COLUMNS,
    ORDER_SORT_KEYS,
    PRIOR_ORDER_COLUMNS,
    filter_dated_orders,
    prior_order_aggregate,
    build_order_sequence,
)
from subsight.operators.orders.transitions import (
    PENDING_ORDER_COLUMNS,
    combine_transitions,
)

# For pending orders, this rule uses the earliest edit timestamp; all others use the latest.
DATED_BY_FIRST_EDIT = ("b_crossell_otp",)

_ACTION_COLUMNS = tuple(f"{family}_action" for family in PRODUCT_FAMILIES)
_FLAG_COLUMNS = tuple(rule.flag for rule in PORTFOLIO_RULES)
_PENDING_EDIT_COLUMNS = (
    "customer_id",
    "order_id",
    "action_created_ts",
    "order_type",
    *_ACTION_COLUMNS,
)
# Join keys that match a pending edit to the customer's orders at the prior order timestamp.
_PRIOR_ORDER_KEYS = ["customer_id", "prior_order_created_ts"]
_HOLDS_TEMPLATE = "holds_{product}"


def customer_portfolios(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each sequenced order with its families, previously bought families and cross-sell flags."""
    order_families = flag_order_families(lines)
    held_aggs = {
        f"held_{family}": running_max(_has_family(family))
        for family in PRODUCT_FAMILIES
    }
    portfolios = build_order_sequence(orders, order_families, held_aggs).select(
        *ORDER_AND_PRIOR_COLUMNS,
        *[
            is_true(name).alias(name)
            for name in (*order_families.drop("order_id").columns, *held_aggs)
        ],
    )
    return portfolios.withColumns(
        {
            rule.flag: rule.made_by_order(
                has="has_{product}_{mode}", had="held_{product}"
            )
            for rule in PORTFOLIO_RULES
        }
    )


def first_family_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each customer's first order per family, with the days since their first order overall."""
    running_aggs = {
        f"held_{family}": running_max(_has_family(family))
        for family in PRODUCT_FAMILIES
    }
    running_aggs["first_order_ts"] = running_min(F.col("order_created_ts"))
    new_families = [
        F.when(_has_family(family) & ~is_true(f"held_{family}"), family)
        for family in PRODUCT_FAMILIES
    ]
    first_order_date = F.to_date(F.coalesce("first_order_ts", "order_created_ts"))
    return (
        build_order_sequence(orders, flag_order_families(lines), running_aggs)
        .select(
            "customer_id",
            F.explode(F.array(*new_families)).alias("family"),
            "order_id",
            "order_created_ts",
            "order_rank",
            F.datediff(F.to_date("order_created_ts"), first_order_date).alias(
                "days_since_first_order"
            ),
        )
        .filter(F.col("family").isNotNull())
    )


def family_debuts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each customer's first purchase time per family as ``first_<family>_ts``, null if none."""
    return (
        filter_dated_orders(orders)
        .join(flag_order_families(lines), "order_id")
        .groupBy("customer_id")
        .agg(
            *[
                F.min(F.when(_has_family(family), F.col("order_created_ts"))).alias(
                    f"first_{family}_ts"
                )
                for family in PRODUCT_FAMILIES
            ]
        )
    )


def match_actions_to_orders(
    order_sequence: DataFrame, tagged_edits: DataFrame
) -> DataFrame:
    """Join each distinct non-pending edit to the customer's next order.

    The edit timestamp must fall strictly between that order and its prior order. The result
    includes all columns of ``order_sequence``.
    """
    edit_columns = (
        "action_created_ts",
        "order_type",
        "order_id_adjusted",
        *_ACTION_COLUMNS,
    )
    edits = (
        tagged_edits.filter(
            ~F.col("is_order_pending")
            & all_not_null("customer_id", "action_created_ts")
        )
        .select("customer_id", *edit_columns)
        .distinct()
    )
    order_struct = F.struct(
        *ORDER_SORT_KEYS, *order_sequence.drop(*ORDER_SORT_KEYS).columns
    )
    return (
        asof_join(
            edits,
            order_sequence,
            ["customer_id"],
            "action_created_ts",
            "order_created_ts",
            {"next_order": running_min(order_struct)},
            inclusive=False,
            forward=True,
            shaped_like=_union_customer_ids(tagged_edits, order_sequence),
        )
        .filter(F.col("next_order.prior_order_created_ts") < F.col("action_created_ts"))
        .select(
            *[f"next_order.{name}" for name in order_sequence.columns], *edit_columns
        )
    )


def compute_placed_cross_sell_times(
    portfolios: DataFrame, tagged_edits: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute cross-sell timestamps for each placed order with edits since the prior order.

    If every edit between the two orders adds the target family in the rule's purchase mode, use
    the latest edit timestamp; otherwise fall back to the order timestamp. With ``strict``,
    non-matching edits are ignored.
    """
    matched_edits = match_actions_to_orders(
        portfolios.select(*ORDER_AND_PRIOR_COLUMNS, *_FLAG_COLUMNS), tagged_edits
    )
    timestamp_columns = []
    for rule in PORTFOLIO_RULES:
        added_at = F.max(F.when(rule.added(), F.col("action_created_ts")))
        if not strict:
            added_at = F.when(F.bool_and(rule.added()), added_at)
        decided_at = F.coalesce(added_at, "order_created_ts")
        timestamp_columns.append(F.when(F.col(rule.flag), decided_at).alias(rule.time))
    return matched_edits.groupBy(*ORDER_AND_PRIOR_COLUMNS, *_FLAG_COLUMNS).agg(
        *timestamp_columns
    )


def join_portfolio_as_of(
    portfolios: DataFrame, tagged_edits: DataFrame, strict: bool = False
) -> DataFrame:
    """Join each distinct pending edit to the latest earlier order and the families held after it.

    Orders tied on timestamp each produce a row, and edits with no earlier order are kept
    unmatched. Unless ``strict``, an edit is dropped as superseded if the customer later placed an
    order and then edited again.
    """
    edits = _get_edits_with_prior_order_ts(portfolios, tagged_edits, strict)
    return spread_join(
        edits, _get_prior_portfolios(portfolios), _PRIOR_ORDER_KEYS, "left"
    ).select(
        *_PENDING_EDIT_COLUMNS,
        *PRIOR_ORDER_COLUMNS,
        *[is_true(f"holds_{f}").alias(f"holds_{f}") for f in PRODUCT_FAMILIES],
    )


def flag_pending_cross_sells(edits_with_portfolio: DataFrame) -> DataFrame:
    """Compute cross-sell flags for the ``join_portfolio_as_of`` rows that add a product family.

    An addition is a cross-sell if the family is new to the customer and they hold the other one.
    """
    return edits_with_portfolio.filter(_adds_any_family()).select(
        *PENDING_ORDER_COLUMNS,
        "action_created_ts",
        *[
            rule.made_by_edit(_HOLDS_TEMPLATE).alias(rule.flag)
            for rule in PORTFOLIO_RULES
        ],
    )


def compute_pending_cross_sell_times(
    portfolios: DataFrame, tagged_edits: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute cross-sell flags and decision timestamps per pending order.

    Equivalent to aggregating ``flag_pending_cross_sells``, but edits are aggregated before the
    join to orders, so the join produces only the final rows.
    """
    agg_exprs = []
    flag_columns = []
    timestamp_columns = []
    for rule in PORTFOLIO_RULES:
        agg_func = F.min if rule.name in DATED_BY_FIRST_EDIT else F.max
        added_at = agg_func(F.when(rule.added(), F.col("action_created_ts")))
        agg_exprs += [
            F.bool_or(rule.added()).alias(rule.flag),
            added_at.alias(rule.time),
        ]
        is_cross_sell = F.col(rule.flag) & rule.is_open(_HOLDS_TEMPLATE)
        flag_columns.append(is_cross_sell.alias(rule.flag))
        timestamp_columns.append(
            F.when(is_cross_sell, F.col(rule.time)).alias(rule.time)
        )
    return (
        _get_edits_with_prior_order_ts(portfolios, tagged_edits, strict)
        .filter(_adds_any_family())
        .groupBy(*_PRIOR_ORDER_KEYS, "order_id")
        .agg(*agg_exprs)
        .join(_get_prior_portfolios(portfolios), _PRIOR_ORDER_KEYS, "left")
        .select(*PENDING_ORDER_COLUMNS, *flag_columns, *timestamp_columns)
    )


def portfolio_cross_sell(
    portfolios: DataFrame, tagged_edits: DataFrame, strict: bool = False
) -> DataFrame:
    """Return cross-sell flags and decision timestamps for edited orders, placed or pending."""
    placed = compute_placed_cross_sell_times(portfolios, tagged_edits, strict)
    pending = compute_pending_cross_sell_times(portfolios, tagged_edits, strict)
    return combine_transitions(placed, pending, PORTFOLIO_RULES)


def cross_sell_alerts(tagged_edits: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Return the distinct pending-order edits that cross-sell a family new to the customer.

    Each edit is evaluated independently against the output of ``family_debuts``, so edits can be
    processed in batches.
    """
    held_template = "(first_{product}_ts < action_created_ts) IS TRUE"
    alert_labels = [
        F.when(rule.made_by_edit(held_template), rule.name) for rule in PORTFOLIO_RULES
    ]
    return (
        tagged_edits.filter(
            F.col("is_order_pending") & any_of(rule.added() for rule in PORTFOLIO_RULES)
        )
        .join(first_purchases, "customer_id")
        .select(
            "customer_id",
            F.col("order_id_adjusted").alias("order_id"),
            "action_created_ts",
            F.explode(F.array(*alert_labels)).alias("product_action"),
        )
        .filter(F.col("product_action").isNotNull())
        .dropDuplicates()
    )


def _get_prior_portfolios(portfolios: DataFrame) -> DataFrame:
    """Alias each order as a prior order, with the families bought up to and including it."""
    return portfolios.select(
        "customer_id",
        F.col("order_id").alias("prior_order_id"),
        F.col("order_created_ts").alias("prior_order_created_ts"),
        *[
            (_has_family(f) | F.col(f"held_{f}")).alias(f"holds_{f}")
            for f in PRODUCT_FAMILIES
        ],
    )


def _get_edits_with_prior_order_ts(
    portfolios: DataFrame, tagged_edits: DataFrame, strict: bool
) -> DataFrame:
    edits = tagged_edits.filter("is_order_pending").withColumnRenamed(
        "order_id_adjusted", "order_id"
    )
    add_prior_ts = (
        _add_prior_order_ts if strict else _add_prior_order_ts_to_latest_edits
    )
    return add_prior_ts(edits.select(*_PENDING_EDIT_COLUMNS).distinct(), portfolios)


def _add_prior_order_ts(edits: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``prior_order_created_ts``, the customer's last order time before the edit."""
    return (
        asof_join(
            edits,
            orders,
            ["customer_id"],
            "action_created_ts",
            "order_created_ts",
            {"last_order": prior_order_aggregate()},
            inclusive=False,
        )
        .withColumn("prior_order_created_ts", F.col("last_order.order_created_ts"))
        .drop("last_order")
    )


def _add_prior_order_ts_to_latest_edits(
    edits: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add the prior order timestamp as ``_add_prior_order_ts`` does, but drop superseded edits.

    Only one prior order timestamp per customer is needed, so no as-of scan is required.
    """
    edited_at = F.col("action_created_ts")
    ordered_at = F.col("order_created_ts")
    latest_edit_times = edits.groupBy("customer_id").agg(
        F.max(edited_at).alias("newest_edit_ts")
    )
    order_ts_bounds = (
        null_safe_join(orders, latest_edit_times, ["customer_id"])
        .filter(ordered_at < F.col("newest_edit_ts"))
        .groupBy("customer_id")
        .agg(F.min(ordered_at).alias("first_ts"), F.max(ordered_at).alias("last_ts"))
    )
    is_after_first = edited_at > F.col("first_ts")
    is_after_last = edited_at > F.col("last_ts")
    return (
        null_safe_join(edits, order_ts_bounds, ["customer_id"], "left")
        .filter(~is_true(is_after_first & ~is_after_last))
        .withColumn("prior_order_created_ts", F.when(is_after_last, F.col("last_ts")))
        .drop("first_ts", "last_ts")
    )


def _union_customer_ids(edits: DataFrame, orders: DataFrame) -> DataFrame:
    return edits.select("customer_id").union(orders.select("customer_id"))


def _adds_any_family() -> Column:
    return any_of(F.col(action_column) == ADDED for action_column in _ACTION_COLUMNS)


def _has_family(family: str) -> Column:
    return any_of(F.col(f"has_{family}_{mode.name}") for mode in PURCHASE_MODES)
