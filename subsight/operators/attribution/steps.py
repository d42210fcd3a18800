"""Aggregate journeys into channel transitions (steps), the input to all four attribution models.

A step table has one row per group, ``from_channel`` and ``to_channel``. A null ``from_channel``
marks the start of a journey and a null ``to_channel`` its end, so no channel name is reserved. Its
metrics are:

* ``converted``, ``non_converted``: how often the step occurs in journeys with that outcome.
* ``linear_credit``: the linear attribution credit for the step's ``from_channel`` touches.

An untracked or Direct-only journey is a single step from the start to MISSING or Direct, flagged by
``is_bypass``. The table's size depends on the number of channels, not the number of journeys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions import paths
from subsight.functions.logic import sum_columns
from subsight.functions.paths import Labels

# Output column that holds the channel name.
CHANNEL_COLUMN = "unified_attribution_key"
STEP_KEYS = ("from_channel", "to_channel")


def build_journey_steps(
    path_counts: DataFrame,
    group_keys: Sequence[str],
    path: str = "key_path",
    labels: Labels = Labels(),
) -> DataFrame:
    """Build the step table from paths with ``converted`` and ``non_converted`` counts."""
    channels = F.col("channels")
    start = F.lit(None).cast("string")

    def build_bypass_step(label: str) -> Column:
        return F.array(
            F.struct(start.alias("from_channel"), F.lit(label).alias("to_channel"))
        )

    # arrays_zip pads the shorter array with null, which adds the step from last touch to end.
    channel_pairs = F.arrays_zip(
        F.array_prepend(channels, start).alias("from_channel"),
        channels.alias("to_channel"),
    )
    steps = (
        F.when(F.col("is_missing"), build_bypass_step(labels.missing))
        .when(F.col("length") == 0, build_bypass_step(labels.direct))
        .otherwise(channel_pairs)
    )
    exploded_steps = (
        path_counts.withColumn(
            "channels", paths.get_non_direct_touches(F.col(path), labels)
        )
        .withColumn("length", F.size(channels))
        .withColumn("is_missing", paths.is_missing(F.col(path), labels))
        .withColumn("is_bypass", F.col("is_missing") | (F.col("length") == 0))
        .select(
            *group_keys,
            "converted",
            "non_converted",
            "length",
            "is_bypass",
            F.inline(steps)
        )
    )
    return aggregate_steps(exploded_steps, group_keys)


def aggregate_steps(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate steps into a step table. Each row needs its counts and its journey's ``length``."""
    linear_credit = F.when(
        F.col("from_channel").isNotNull(), F.col("converted") / F.col("length")
    )
    return steps.groupBy(*group_keys, *STEP_KEYS, "is_bypass").agg(
        *sum_columns("converted", "non_converted"),
        F.sum(linear_credit).alias("linear_credit")
    )
