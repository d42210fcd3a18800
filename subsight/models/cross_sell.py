"""Propensity of customers who have bought only family A to buy family B within a quarter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import start_of_day, calendar_months_between
from subsight.functions.logic import is_true
from subsight.models.features import (
    EDIT_SIGNALS,
    ORDER_SIGNALS,
    to_activity,
    edit_activity,
    order_activity,
    with_features,
)
from subsight.models.logistic import fit_logistic, outcome_to_counts
from subsight.operators.orders.portfolio import family_debuts
from subsight.operators.orders.products import tag_actions
from subsight.operators.orders.rules import ADDED
from subsight.sources.scratch import materialize

_HORIZON_MONTHS = 3
_ADDED_B = "added_b"


def score_cross_sell(
    orders: DataFrame, lines: DataFrame, actions: DataFrame, cutoff: date
) -> DataFrame:
    """Score customers with only family A as of ``cutoff``, which must be the first day of a month.

    The model is trained on snapshots from the start of every earlier quarter, whose labels are all
    known by the cutoff. The ``bought_b`` label is returned for evaluation.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cut must be the first day of a month, not {cutoff}")
    month = F.col("month")
    first_a = F.to_date("first_a_ts")
    first_b = F.to_date("first_b_ts")
    months_back = F.sequence(
        F.lit(0),
        calendar_months_between(first_a, F.lit(cutoff)),
        F.lit(_HORIZON_MONTHS),
    )
    samples = (
        family_debuts(orders, lines)
        .filter(first_a < cutoff)
        .withColumn("months_back", F.explode(months_back))
        .withColumn("month", F.add_months(F.lit(cutoff), -F.col("months_back")))
        .filter((first_a < month) & ~is_true(first_b < month))
        .select(
            "customer_id",
            month,
            F.datediff(month, first_a).alias("days_with_a"),
            is_true(first_b < F.add_months(month, _HORIZON_MONTHS)).alias("bought_b"),
        )
    )
    events = (
        order_activity(orders)
        .unionByName(edit_activity(actions))
        .unionByName(_find_family_b_additions(orders, lines, actions, cutoff))
    )
    signals = (*ORDER_SIGNALS, *EDIT_SIGNALS, _ADDED_B)
    features_df = materialize(
        with_features(samples, events, signals, [F.col("days_with_a")]),
        "cross-sell-cases",
    )
    model = fit_logistic(
        features_df.filter(month < cutoff), *outcome_to_counts("bought_b")
    )
    return features_df.filter(month == cutoff).select(
        "customer_id", "bought_b", model.probability().alias("buy_probability")
    )


def _find_family_b_additions(
    orders: DataFrame, lines: DataFrame, actions: DataFrame, cutoff: date
) -> DataFrame:
    """Return activity events for edits that add a variant sold as family B before the cutoff."""
    prior_orders = orders.filter(F.col("order_created_ts") < start_of_day(cutoff))
    variants = (
        lines.filter("is_b")
        .join(prior_orders, "order_id", "left_semi")
        .select("product_variant_id", "is_b")
        .distinct()
    )
    tagged = tag_actions(actions, materialize(variants, "b-variants"), {"b": "is_b"})
    return to_activity(
        tagged.filter(F.col("b_action") == ADDED), "action_created_ts", F.lit(_ADDED_B)
    )
