"""Derive decision timestamps for upsells, downgrades and cross-sells from subscription edits.

The default rules are lenient about which edits can supply a transition's timestamp. For strict
matching, use ``strict=True`` for placed orders and ``get_priors_from_orders`` for pending ones.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.operators.orders.flags import PRIOR_BASKET_TEMPLATE
from subsight.operators.orders.rules import BASKET_RULES, TransitionRule
from subsight.operators.orders.sequence import (
    ORDER_AND_PRIOR_COLUMNS,
    PRIOR_ORDER_COLUMNS,
)

PENDING_ORDER_COLUMNS = ("customer_id", "order_id", *PRIOR_ORDER_COLUMNS)
TRANSITION_COLUMNS = (
    "customer_id",
    "order_id",
    "is_order_pending",
    "order_created_ts",
    *PRIOR_ORDER_COLUMNS,
)


def compute_placed_transition_times(
    order_flags: DataFrame,
    tagged_edits: DataFrame,
    strict: bool = False,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Timestamp each flagged transition of an edited, placed order using its latest qualifying edit.

    By default, an edit qualifies unless it has a different purchase mode or applies a non-add
    action to the target, so edits to unrelated products also qualify. With ``strict``, only edits
    that add the target in the rule's mode qualify. A null edit timestamp falls back to the order
    timestamp.
    """
    edited_at = F.col("action_created_ts")
    ordered_at = F.col("order_created_ts")
    has_null_ts = edited_at.isNull()
    agg_exprs, timestamp_columns = [], []
    for rule in moves:
        is_qualifying = rule.added() if strict else rule.maybe_added()
        null_ts_flag = f"{rule.name}_untimed"
        agg_exprs += [
            F.max(F.when(is_qualifying, edited_at)).alias(rule.time),
            F.bool_or(is_qualifying & has_null_ts).alias(null_ts_flag),
        ]
        latest_ts = F.greatest(rule.time, F.when(F.col(null_ts_flag), ordered_at))
        timestamp_columns.append(F.when(F.col(rule.flag), latest_ts).alias(rule.time))
    edits_per_order = (
        tagged_edits.filter(
            ~F.col("is_order_pending") & F.col("order_id_adjusted").isNotNull()
        )
        .groupBy(F.col("order_id_adjusted").alias("order_id"))
        .agg(*agg_exprs)
    )
    return order_flags.join(edits_per_order, "order_id").select(
        *ORDER_AND_PRIOR_COLUMNS, *[rule.flag for rule in moves], *timestamp_columns
    )


def get_priors_from_flags(order_flags: DataFrame) -> DataFrame:
    """Select the ``prior_`` columns of ``order_flags``, covering only orders with a placed successor."""
    return order_flags.select(
        *[name for name in order_flags.columns if name.startswith("prior_")]
    )


def get_priors_from_orders(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build the ``prior_`` columns for every order, including those with no subsequent order."""
    priors = orders.select("order_id", "order_created_ts").join(
        baskets, "order_id", "full"
    )
    return priors.toDF(*[f"prior_{name}" for name in priors.columns])


def flag_pending_transitions(
    tagged_edits: DataFrame,
    priors: DataFrame,
    keep_unknown_prior: bool = False,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Flag transitions by comparing each distinct pending edit with its prior order's basket.

    If the prior order is missing from ``priors``, all flags are false and ``prior_order_id`` is
    null unless ``keep_unknown_prior`` is set.
    """
    pending_edits = tagged_edits.filter("is_order_pending").distinct()
    edits = pending_edits.withColumnRenamed("prior_order_id", "scheduled_after")
    prior_id = F.col("scheduled_after" if keep_unknown_prior else "prior_order_id")
    return edits.join(
        priors, F.col("scheduled_after") == F.col("prior_order_id"), "left"
    ).select(
        "customer_id",
        F.col("order_id_adjusted").alias("order_id"),
        prior_id.alias("prior_order_id"),
        "prior_order_created_ts",
        "action_created_ts",
        *[rule.made_by_edit(PRIOR_BASKET_TEMPLATE).alias(rule.flag) for rule in moves],
    )


def compute_pending_transition_times(
    flagged_edits: DataFrame,
    moves: Sequence[TransitionRule] = BASKET_RULES,
    first_edit_rules: Collection[str] = (),
) -> DataFrame:
    """Aggregate edit flags per pending order, with the latest flagged edit's timestamp for each.

    Rules named in ``first_edit_rules`` use the earliest flagged edit instead.
    """
    timestamp_columns = []
    for rule in moves:
        agg_func = F.min if rule.name in first_edit_rules else F.max
        timestamp_columns.append(
            agg_func(F.when(F.col(rule.flag), F.col("action_created_ts"))).alias(
                rule.time
            )
        )
    return flagged_edits.groupBy(*PENDING_ORDER_COLUMNS).agg(
        *[F.bool_or(rule.flag).alias(rule.flag) for rule in moves], *timestamp_columns
    )


def combine_transitions(
    placed: DataFrame,
    pending: DataFrame,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Union placed and pending orders, adding the distinct count and max of their decision timestamps."""
    timestamp_columns = [rule.time for rule in moves]
    distinct_timestamps = F.array_distinct(F.array_compact(F.array(*timestamp_columns)))
    combined = placed.withColumn("is_order_pending", F.lit(False)).unionByName(
        pending.withColumn("is_order_pending", F.lit(True)), allowMissingColumns=True
    )
    return combined.select(
        *TRANSITION_COLUMNS,
        *[rule.flag for rule in moves],
        *timestamp_columns,
        F.size(distinct_timestamps).alias("unique_action_ts_count"),
        F.array_max(F.array(*timestamp_columns)).alias("max_action_timestamp"),
    )


def order_transitions(
    order_flags: DataFrame,
    tagged_edits: DataFrame,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Return transition flags and decision timestamps for every edited order, placed or pending."""
    flagged_edits = flag_pending_transitions(
        tagged_edits, get_priors_from_flags(order_flags), moves=moves
    )
    placed = compute_placed_transition_times(order_flags, tagged_edits, moves=moves)
    return combine_transitions(
        placed, compute_pending_transition_times(flagged_edits, moves), moves
    )


def build_order_transitions_strict(
    order_flags: DataFrame,
    tagged_edits: DataFrame,
    priors: DataFrame,
    moves: Sequence[TransitionRule] = BASKET_RULES,
) -> DataFrame:
    """Build ``order_transitions`` with strict rules, using ``priors`` from ``get_priors_from_orders``."""
    flagged_edits = flag_pending_transitions(
        tagged_edits, priors, keep_unknown_prior=True, moves=moves
    )
    placed = compute_placed_transition_times(
        order_flags, tagged_edits, strict=True, moves=moves
    )
    return combine_transitions(
        placed, compute_pending_transition_times(flagged_edits, moves), moves
    )


def unpivot_transitions(
    transitions: DataFrame, moves: Sequence[TransitionRule] = BASKET_RULES
) -> DataFrame:
    """Unpivot to one row per true flag, using the order timestamp if the transition's is null."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("product_action"),
            F.coalesce(rule.time, "order_created_ts").alias("action_ts"),
            F.col(rule.flag).alias("happened"),
        )
        for rule in moves
    ]
    return (
        transitions.select(*TRANSITION_COLUMNS, F.inline(F.array(*rule_structs)))
        .filter("happened")
        .drop("happened")
    )
