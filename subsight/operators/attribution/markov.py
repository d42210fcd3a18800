"""First-order Markov models of customer journeys.

The model follows Anderl, Becker, von Wangenheim and Schumann, "Mapping the customer journey"
(2016): a channel is valued by its removal effect, the share of conversions that would be lost if
journeys ended on reaching it. All probabilities are solved exactly rather than simulated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.logic import snap_to_zero
from subsight.operators.attribution.chain_solver import compute_expected_visits
from subsight.operators.attribution.steps import CHANNEL_COLUMN

_PROBABILITY_TOLERANCE = 1e-12


def build_markov_transitions(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build each group's transition graph. Start, conversion and lost have a kind but no channel."""

    def build_edge(kind: str, weight: Column) -> Column:
        return F.struct(F.lit(kind).alias("to_kind"), weight.alias("weight"))

    converted = F.col("converted")
    non_converted = F.col("non_converted")
    edges = F.when(
        F.col("to_channel").isNull(),
        F.array(build_edge("conversion", converted), build_edge("lost", non_converted)),
    ).otherwise(F.array(build_edge("channel", converted + non_converted)))
    outgoing_weight = F.sum("weight").over(
        Window.partitionBy(*group_keys, "from_channel")
    )
    return (
        steps.filter(~F.col("is_bypass"))
        .select("*", F.inline(edges))
        .filter(F.col("weight") > 0)
        .select(
            *group_keys,
            F.when(F.isnull("from_channel"), "start")
            .otherwise("channel")
            .alias("from_kind"),
            "from_channel",
            "to_kind",
            "to_channel",
            "weight",
            (F.col("weight") / outgoing_weight).alias("probability"),
        )
    )


def compute_removal_effects(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the share of each group's conversion probability lost by removing each channel.

    Removing a channel loses exactly the paths that reach it and then convert, so the chain is
    solved once for all channels. The effect is null for groups with no conversions.
    """
    conversion_probability = _clamp_probability(F.col("overall_conversion"))
    removal_effect = F.try_divide(
        _reach_probability() * F.col("to_conversion"), conversion_probability
    )
    return compute_expected_visits(edges, group_keys).select(
        *group_keys,
        F.col("channel").alias(CHANNEL_COLUMN),
        conversion_probability.alias("conversion_probability"),
        _clamp_probability(removal_effect).alias("removal_effect"),
    )


def compute_channel_probabilities(
    edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each channel's reach and conversion probabilities and expected remaining touches."""
    return compute_expected_visits(edges, group_keys).select(
        *group_keys,
        F.col("channel").alias(CHANNEL_COLUMN),
        _clamp_probability(_reach_probability()).alias("reach_probability"),
        _clamp_probability(F.col("to_conversion")).alias("conversion_probability"),
        F.greatest("to_channels", F.lit(1.0)).alias("expected_touches"),
    )


def _reach_probability() -> Column:
    """Derive P(reach) from expected visits, using ``from_start = P(reach) * from_itself``."""
    return F.col("from_start") / F.col("from_itself")


def _clamp_probability(value: Column) -> Column:
    return F.when(value > 1, 1.0).otherwise(snap_to_zero(value, _PROBABILITY_TOLERANCE))
