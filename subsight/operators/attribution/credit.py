"""Allocate each group's conversion credit to channels from a step table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import sum_columns, snap_to_zero
from subsight.functions.paths import Labels
from subsight.operators.attribution.markov import (
    build_markov_transitions,
    compute_removal_effects,
)
from subsight.operators.attribution.steps import CHANNEL_COLUMN, STEP_KEYS
from subsight.operators.core.joins import null_safe_join

MARKOV = "markov_conversions"
FIRST_TOUCH = "first_touch_conversions"
LAST_TOUCH = "last_touch_conversions"
LINEAR = "linear_touch_conversions"
CREDITS = (MARKOV, FIRST_TOUCH, LAST_TOUCH, LINEAR)

_CREDIT_TOLERANCE = 1e-9


def compute_heuristic_credit(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute first-touch, last-touch and linear credit per group and channel."""
    converted = F.col("converted")
    return (
        steps.filter(~F.col("is_bypass"))
        .groupBy(*group_keys, F.coalesce(*STEP_KEYS).alias(CHANNEL_COLUMN))
        .agg(
            _sum_or_zero(F.when(F.isnull("from_channel"), converted)).alias(
                FIRST_TOUCH
            ),
            _sum_or_zero(F.when(F.isnull("to_channel"), converted)).alias(LAST_TOUCH),
            _sum_or_zero(F.col("linear_credit")).alias(LINEAR),
        )
    )


def add_markov_credit(
    heuristic_credit: DataFrame, removal_effects: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add Markov credit proportional to the removal effects; zero for groups with no conversions."""
    group_window = Window.partitionBy(*group_keys)
    effect = F.col("removal_effect")
    credit = F.sum(LAST_TOUCH).over(group_window) * F.try_divide(
        effect, F.sum(effect).over(group_window)
    )
    return null_safe_join(
        heuristic_credit, removal_effects, [*group_keys, CHANNEL_COLUMN]
    ).withColumn(
        MARKOV, snap_to_zero(F.coalesce(credit, F.lit(0.0)), _CREDIT_TOLERANCE)
    )


def compute_bypass_credit(
    steps: DataFrame, group_keys: Sequence[str], labels: Labels = Labels()
) -> DataFrame:
    """Credit unmodeled conversions to a MISSING and a Direct row per group, emitted even if zero."""
    rows = []
    for label in labels:
        conversions = _sum_or_zero(
            F.when(F.col("to_channel") == label, F.col("converted"))
        )
        rows.append(
            F.struct(
                F.lit(label).alias(CHANNEL_COLUMN),
                *[conversions.alias(name) for name in CREDITS]
            )
        )
    return (
        steps.filter(F.isnull("from_channel"))
        .groupBy(*group_keys)
        .agg(F.inline(F.array(*rows)))
    )


def attribute(
    steps: DataFrame, group_keys: Sequence[str], labels: Labels = Labels()
) -> DataFrame:
    """Compute credit under all four models, plus the removal effect, per group and channel.

    Each model's credit sums to the group's conversions. ``steps`` is read several times, so it
    should be materialized.
    """
    removal_effects = compute_removal_effects(
        build_markov_transitions(steps, group_keys), group_keys
    )
    return (
        add_markov_credit(
            compute_heuristic_credit(steps, group_keys), removal_effects, group_keys
        )
        .unionByName(
            compute_bypass_credit(steps, group_keys, labels), allowMissingColumns=True
        )
        .select(*group_keys, CHANNEL_COLUMN, *CREDITS, "removal_effect")
    )


def attribution_model_comparison(daily_credit: DataFrame) -> DataFrame:
    """Compare Markov and last-touch credit per month, order type and channel."""
    total_conversions = F.sum(LAST_TOUCH).over(
        Window.partitionBy("month", "mta_order_type")
    )
    return (
        daily_credit.groupBy(
            trunc_to_month("order_date").alias("month"),
            "mta_order_type",
            CHANNEL_COLUMN,
        )
        .agg(*sum_columns(*CREDITS))
        .withColumns(
            {
                "markov_share": F.try_divide(MARKOV, total_conversions),
                "last_touch_share": F.try_divide(LAST_TOUCH, total_conversions),
                "markov_to_last_touch": F.try_divide(MARKOV, LAST_TOUCH),
            }
        )
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))
