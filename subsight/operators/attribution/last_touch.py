"""Last-touch attribution: credit each product decision to a single touch.

A *marketing* touch has a known source other than Direct. Marketing touches take priority over all
others regardless of age; within the same priority, the latest touch is selected. Ties are broken
by source, person and event date, in ascending order.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import start_of_day
from subsight.functions.logic import is_true, nulls_last_sort_fields
from subsight.functions.paths import DIRECT
from subsight.operators.attribution.windows import (
    ORDER_KEYS,
    TOUCH_COLUMNS,
    LINK_JOIN_KEYS,
    DecisionWindows,
)
from subsight.operators.core.scan import asof_join, running_min
from subsight.operators.orders.sequence import PRIOR_ORDER_COLUMNS

ACTION_KEYS = (*ORDER_KEYS, "product_action")


def flag_marketing_touches(
    touches: DataFrame, sources: DataFrame, direct: str = DIRECT
) -> DataFrame:
    """Select the touch columns and add ``is_marketing``, true for known non-``direct`` sources."""
    marketing_sources = sources.filter(F.col("attribution_source_sk") != direct).select(
        "attribution_source_sk", F.lit(True).alias("is_marketing")
    )
    return touches.join(marketing_sources, "attribution_source_sk", "left").select(
        *TOUCH_COLUMNS, is_true("is_marketing").alias("is_marketing")
    )


def touch_rank() -> Column:
    """Build a struct sort key that orders flagged touches by attribution priority, highest first."""
    return F.struct(
        (~F.col("is_marketing")).alias("is_fallback"),
        (start_of_day(date(1970, 1, 1)) - F.col("event_occurred_ts")).alias(
            "staleness"
        ),
        *nulls_last_sort_fields("attribution_source_sk"),
        "person_id",
        *nulls_last_sort_fields("event_occurred_date"),
        "event_occurred_ts",
    )


def attribute_orders(
    transitions: DataFrame, identity_map: DataFrame, flagged_touches: DataFrame
) -> DataFrame:
    """Return the transition row and credited touch for each order with a touch in its window."""
    windows = DecisionWindows.of(transitions, "max_action_timestamp", identity_map)
    return select_credited_touches(windows, ORDER_KEYS, flagged_touches)


def last_non_direct_by_order(
    transitions: DataFrame,
    identity_map: DataFrame,
    touches: DataFrame,
    sources: DataFrame,
    direct: str = DIRECT,
) -> DataFrame:
    """Credit each order to the top-ranked touch between the previous order and its last decision."""
    flagged_touches = flag_marketing_touches(touches, sources, direct)
    return attribute_orders(transitions, identity_map, flagged_touches).drop(
        "is_marketing"
    )


def last_touch_any_source(
    transitions: DataFrame, identity_map: DataFrame, touches: DataFrame
) -> DataFrame:
    """Credit each order to the latest touch in its window, regardless of source."""
    equal_priority_touches = touches.select(
        *TOUCH_COLUMNS, F.lit(False).alias("is_marketing")
    )
    return attribute_orders(
        select_order_windows(transitions), identity_map, equal_priority_touches
    ).select(*ORDER_KEYS, *TOUCH_COLUMNS)


def select_order_windows(transitions: DataFrame) -> DataFrame:
    """Return transitions without their flags, for callers that only need the credited touch."""
    return transitions.select(
        *ORDER_KEYS, "is_order_pending", *PRIOR_ORDER_COLUMNS, "max_action_timestamp"
    )


def last_non_direct_by_action(
    actions: DataFrame,
    identity_map: DataFrame,
    touches: DataFrame,
    sources: DataFrame,
    direct: str = DIRECT,
) -> DataFrame:
    """Credit each ``unpivot_transitions`` row to the top-ranked touch as of its decision time."""
    flagged_touches = flag_marketing_touches(touches, sources, direct)
    windows = DecisionWindows.of(actions, "action_ts", identity_map)
    return select_credited_touches(windows, ACTION_KEYS, flagged_touches).drop(
        "is_marketing"
    )


def last_non_direct_with_lookback(
    actions: DataFrame,
    identity_map: DataFrame,
    touches: DataFrame,
    sources: DataFrame,
    lookback: timedelta,
    direct: str = DIRECT,
) -> DataFrame:
    """Attribute each action within ``lookback`` and compare the source with an unlimited lookback."""
    windows = DecisionWindows.of(actions, "action_ts", identity_map)
    credited_touches = (
        _find_nearest_touches(windows, flag_marketing_touches(touches, sources, direct))
        .groupBy(*ACTION_KEYS)
        .agg(
            F.min("touch").alias("unlimited"),
            F.min(_best_touch(not_before=F.col("action_ts") - F.lit(lookback))).alias(
                "limited"
            ),
        )
    )
    unlimited_source = F.col("unlimited.attribution_source_sk")
    is_attributed = F.col("limited").isNotNull()
    is_same_source = F.col("limited.attribution_source_sk").eqNullSafe(unlimited_source)
    return credited_touches.select(
        *ACTION_KEYS,
        unlimited_source.alias("unlimited_source"),
        "limited.attribution_source_sk",
        "limited.event_occurred_ts",
        "limited.person_id",
        is_attributed.alias("is_attributed"),
        (~(is_attributed & is_same_source)).alias("source_changed"),
    )


def select_credited_touches(
    windows: DecisionWindows, keys: Sequence[str], flagged_touches: DataFrame
) -> DataFrame:
    """Return the decision and credited touch for each key with a touch in any of its windows."""
    # An order can have multiple rows; if they tie on the top-ranked touch, prefer the non-pending one.
    candidate = F.struct(
        "touch",
        "is_order_pending",
        *nulls_last_sort_fields("prior_order_id"),
        F.struct(*windows.rows.drop("window_end").columns).alias("decision"),
    )
    return (
        _find_nearest_touches(windows, flagged_touches)
        .groupBy(*keys)
        .agg(F.min(candidate).alias("winner"))
        .select(
            "winner.decision.*",
            *[f"winner.touch.{name}" for name in TOUCH_COLUMNS],
            (~F.col("winner.touch.is_fallback")).alias("is_marketing"),
        )
    )


def _find_nearest_touches(
    windows: DecisionWindows, flagged_touches: DataFrame
) -> DataFrame:
    """Return the top-ranked in-window ``touch`` per decision and join key, dropping unmatched rows.

    Only the latest marketing and non-marketing touches are candidates; one as-of join finds both.
    """
    join_inputs = windows.meet(flagged_touches)
    is_marketing = F.col("is_marketing")
    nearest_touches = asof_join(
        join_inputs.windows,
        join_inputs.touches,
        LINK_JOIN_KEYS,
        "window_end",
        "event_occurred_ts",
        {
            "last_marketing": running_min(F.when(is_marketing, touch_rank())),
            "last_other": running_min(F.when(~is_marketing, touch_rank())),
        },
        shaped_like=join_inputs.sizes,
    )
    return nearest_touches.withColumn("touch", _best_touch()).filter(
        F.col("touch").isNotNull()
    )


def _best_touch(not_before: Column | None = None) -> Column:
    def null_if_outside_window(touch: Column) -> Column:
        is_in_window = touch["event_occurred_ts"] > F.col("prior_order_created_ts")
        if not_before is not None:
            is_in_window &= touch["event_occurred_ts"] >= not_before
        return F.when(is_in_window, touch)

    return F.coalesce(
        null_if_outside_window(F.col("last_marketing")),
        null_if_outside_window(F.col("last_other")),
    )
