"""Flag upsells, downgrades and cross-sells by comparing each order with its prior order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import start_of_day
from subsight.operators.orders.rules import BASKET_RULES, TransitionRule
from subsight.operators.orders.sequence import (
    PRIOR_ORDER_COLUMNS,
    prior_order_aggregate,
    build_order_sequence,
)

# The first date for which product transitions are reported.
FLAGS_START_DATE = date(2024, 8, 1)

CURRENT_BASKET_TEMPLATE = "current_{product}_{mode}"
PRIOR_BASKET_TEMPLATE = "prior_{product}_{mode}"


def build_basket_pairs(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return sequenced orders with ``current_`` and ``prior_`` basket columns, null if missing."""
    basket_cols = baskets.drop("order_id").columns
    return build_order_sequence(
        orders, baskets, {"prior_basket": prior_order_aggregate(*basket_cols)}
    ).select(
        "order_id",
        "customer_id",
        "subscription_id",
        "order_created_ts",
        *PRIOR_ORDER_COLUMNS,
        *[F.col(name).alias(f"current_{name}") for name in basket_cols],
        *[F.col(f"prior_basket.{name}").alias(f"prior_{name}") for name in basket_cols],
    )


def add_transition_flags(
    basket_pairs: DataFrame, moves: Sequence[TransitionRule] = BASKET_RULES
) -> DataFrame:
    """Add one flag column per transition rule. A missing basket yields false, never null."""
    return basket_pairs.withColumns(
        {
            rule.flag: rule.made_by_order(
                CURRENT_BASKET_TEMPLATE, PRIOR_BASKET_TEMPLATE
            )
            for rule in moves
        }
    )


def order_flags(
    orders: DataFrame,
    baskets: DataFrame,
    since: date = FLAGS_START_DATE,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Return basket pairs and flags for orders on or after ``since``. Prior orders may be older."""
    basket_pairs = build_basket_pairs(orders, baskets).filter(
        F.col("order_created_ts") >= start_of_day(since)
    )
    return add_transition_flags(basket_pairs, moves)
